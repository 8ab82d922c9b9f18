"""An exact similarity join for strings within an edit distance of one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.operators.joins import hint_shuffle_join

# Each piece adds a row to the shuffle. With longer or fewer pieces, too many strings would share a deletion
# variant, such as all names with the same given name and a short surname.
MAX_PIECE_LENGTH = 3
MIN_PIECES = 3


def join_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct string pairs with the same first character and an edit ``distance`` of at most one.

    The first column of each DataFrame must hold non-empty strings, and ``left`` should be the smaller side.
    Other columns are passed through and should have only a few distinct values per string.

    Each right string is split into short pieces after its first character. A single edit affects only one
    piece, so candidates are found by an equi-join on deletion variants, which each omit one piece. Each left
    string is split once for each of the three possible lengths of a match. Inputs are deduplicated first, so
    the number of strings per variant is bounded by piece length and alphabet size, regardless of row count.
    """
    left_key = left.columns[0]
    right_key = right.columns[0]
    length, piece = F.col("_length"), F.col("_piece")
    candidate_lengths = F.explode(
        F.sequence(F.length(left_key) - 1, F.length(left_key) + 1)
    )
    probes, probe_variant = _deletion_variants(
        left.distinct().withColumn("_length", candidate_lengths),
        left_key,
        length,
        "_piece",
    )
    targets, target_variant = _deletion_variants(
        right.distinct(), right_key, F.length(right_key), "_target_piece"
    )
    join_condition = [
        probe_variant == target_variant,
        length == F.length(right_key),
        piece == F.col("_target_piece"),
    ]

    # A pair may share several variants. Deduplicate by keeping the match at the first differing piece, or else the last piece.
    start = _piece_offset(length, piece)
    end = _piece_offset(length, piece + 1)
    is_last = piece == _piece_count(length) - 1
    is_canonical = (F.left(left_key, start) == F.left(right_key, start)) & (
        (F.left(left_key, end) != F.left(right_key, end)) | is_last
    )
    return (
        hint_shuffle_join(probes)
        .join(targets, join_condition)
        .withColumn("distance", F.levenshtein(left_key, right_key, threshold=1))
        .filter((F.col("distance") >= 0) & is_canonical)
        .select(*left.columns, *right.columns, "distance")
    )


def _deletion_variants(
    df: DataFrame, text_column: str, length: Column, piece_column: str
) -> tuple[DataFrame, Column]:
    """Return one row per piece of each string, and the hash of the string with that piece removed.

    Strings are split as if they had the given ``length``. The hash is returned as an expression so that
    it does not add to the shuffle size.
    """
    pieces = df.withColumn(
        piece_column, F.explode(F.sequence(F.lit(0), _piece_count(length) - 1))
    )
    prefix_length = _piece_offset(length, F.col(piece_column))
    suffix_length = length - _piece_offset(length, F.col(piece_column) + 1)
    return pieces, F.xxhash64(
        F.left(text_column, prefix_length), F.right(text_column, suffix_length)
    )


def _piece_count(length: Column) -> Column:
    return F.greatest(F.lit(MIN_PIECES), F.ceil((length - 1) / MAX_PIECE_LENGTH))


def _piece_offset(length: Column, piece: Column) -> Column:
    """Return the zero-based character offset at which a piece starts."""
    return 1 + ((length - 1) * piece / _piece_count(length)).cast("int")
