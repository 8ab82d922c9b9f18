"""PII kind definitions and the weak labelers that vote on each candidate span.

Patterns use Java regex syntax. They are possessive or anchored wherever that does not affect matches,
which keeps matching time linear and avoids stack overflows on pathological inputs such as a million digits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELERS = ("regex", "gazetteer", "context")
CONTEXT_CHARS = 32

Test = Callable[[Column], Column]


def _contains(*substrings: str) -> Test:
    return lambda text: F.greatest(
        F.lit(False), *(text.contains(substring) for substring in substrings)
    )


def _any_word_pattern(words: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _is_card(span: Column) -> Column:
    reversed_digits = F.split(F.reverse(_digits(span)), "")
    weighted_digits = F.transform(
        reversed_digits, lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    luhn_sum = F.aggregate(
        weighted_digits,
        F.lit(0),
        lambda acc, value: acc + F.when(value > 9, value - 9).otherwise(value),
    )
    return F.when(
        F.length(_digits(span)).between(12, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_ip(span: Column) -> Column:
    return F.forall(F.split(span, r"\."), lambda octet: octet.cast("double") <= 255)


@dataclass(frozen=True)
class Labeler:
    """A labeling function that votes -1 if ``against`` matches, else +1 if ``favour`` matches, else 0 (abstain)."""

    favour: str | None = None
    against: str | None = None

    def on(self, text: Column) -> Column:
        cases = ((self.against, -1), (self.favour, 1))
        return F.coalesce(
            *(F.when(text.rlike(pattern), vote) for pattern, vote in cases if pattern),
            F.lit(0),
        )


@dataclass(frozen=True)
class PiiKind:
    """Detection settings for one kind of PII.

    ``pattern`` extracts candidate spans from texts that pass the cheap ``hint`` prefilter, which by default
    checks for a digit. If ``rule`` is set, spans that pass it are marked certain and the rest are dropped.
    Otherwise ``regex`` and ``gazetteer`` vote on the span, and ``context`` votes on the text just before it.
    """

    name: str
    pattern: str
    hint: Test | None = None
    rule: Test | None = None
    regex: Labeler = Labeler()
    gazetteer: Labeler = Labeler()
    context: Labeler = Labeler()

    def votes(self, span: Column, left_context: Column) -> Column:
        return F.array(
            self.regex.on(span), self.gazetteer.on(span), self.context.on(left_context)
        )


# Common given names and family names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alice Ana Andrea Andrew Anna Anne Antonio Barbara Bob Carlos Carmen Charles Christopher Claire Daniel David
    Elizabeth Emily Emma Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John Jorge José
    Joseph Juan Julia Karen Karl Klaus Laura Linda Lisa Luis Manuel Maria María Marie Mark Martin Mary Matthew
    Michael Michel Monika Nathalie Nicolas Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie
    Stefan Susan Thomas Ursula William Wolfgang
"""
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González Jackson
    Johnson Jones Lee Lefebvre López Martin Martínez Meyer Miller Moore Moreau Müller Pérez Petit Rodríguez
    Sánchez Schmidt Schneider Smith Taylor Wagner Weber Williams Wilson
"""
# Words indicating that a pair of capitalized words is not a person's name.
NON_PERSON_WORDS = "Avenue Bank City Commons Company Foundation Group Hotel Inc License Ltd Public Road Street University"
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
# Context words indicating that the following number is a non-personal identifier.
CATALOGUE_CUES = _any_word_pattern(
    "build invoice isbn item model order part ref serial sku ticket tracking version"
)
DIGEST_CUES = _any_word_pattern("checksum commit digest hash sha")

RULE_BASED_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _contains("@"),
        rule=F.isnotnull,
    ),
    PiiKind("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", rule=_is_ip),
    PiiKind("card", r"[0-9](?:[\x20-]?[0-9])++", rule=_is_card),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _contains("+"),
        lambda span: F.length(_digits(span)).between(9, 15),
    ),
)

VOTED_KINDS = (
    PiiKind(
        "account",
        r"[0-9](?<![\w+.-].)[0-9]{3}(?:[0-9]{8,15}|(?:[\x20-][0-9]{4,6}){2,3})(?![\w-])",
        regex=Labeler(
            r"^(?:[0-9]{4}[\x20-]?){4}$|^[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5}$",
            r"^(.)(?:\1|\D)*$",
        ),
        gazetteer=Labeler("^(?:4|5[1-5]|3[47]|6011|65)"),
        context=Labeler(
            _any_word_pattern(
                "account amex card carte compte cuenta karte konto tarjeta visa"
            ),
            CATALOGUE_CUES,
        ),
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[0-9]{1,3})?(?!\w)",
        regex=Labeler(r"(?:[0-9]\x20?){10}"),
        gazetteer=Labeler("^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)"),
        context=Labeler(
            _any_word_pattern("account bank compte cuenta iban konto transfer"),
            CATALOGUE_CUES,
        ),
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![\w+.-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        regex=Labeler("^[0-8]", "-00-|-0000$"),
        gazetteer=Labeler(against="^(?:000|666)"),
        context=Labeler(
            _any_word_pattern("id insurance security ssn taxpayer"), CATALOGUE_CUES
        ),
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![\w+.-].)[0-9]{1,4}\)?(?:[\x20.-][0-9]{2,4}){2,4}(?![\w-]|\.[0-9])",
        regex=Labeler(
            r"^(?:\([0-9]{3}\)\x20|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$|^0[0-9](?:[\x20.][0-9]{2}){4}$",
            r"^(?:\D*[0-9]){0,8}$|^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$",
        ),
        gazetteer=Labeler(against=r"^\(?8(?:00|33|44|55|66|77|88)\D"),
        context=Labeler(
            _any_word_pattern(
                "call cell fax mobile phone tel tél telefon teléfono téléphone"
            ),
            CATALOGUE_CUES,
        ),
    ),
    PiiKind(
        "birth_date",
        r"[0-9](?<![\w./-].)[0-9]{0,3}[./-][0-9]{1,2}[./-][0-9]{2,4}(?![\w/-]|\.[0-9])",
        regex=Labeler(against=r"^(?!.*\b(?:19|20)[0-9]{2}\b)"),
        context=Labeler(
            _any_word_pattern(
                "birth birthday born dob geboren nacida nacido naissance née"
            )
        ),
    ),
    PiiKind(
        "address",
        rf"[0-9](?<![\w.-].)[0-9]{{0,4}}(?:\x20\p{{Lu}}\p{{Ll}}++){{1,3}}\x20(?:{'|'.join(STREET_WORDS.split())})\b",
        regex=Labeler("^[1-9]"),
        gazetteer=Labeler(_any_word_pattern("Avenue Boulevard Lane Road Street")),
        context=Labeler(
            _any_word_pattern("address at deliver lives living resides ship")
        ),
    ),
    PiiKind(
        "secret",
        r"[\w-](?<![\w-].)[\w-]{19,}+(?<=[0-9][\w-]{0,19})",
        regex=Labeler(r"^(?:[^0-9]*+[0-9]++){4}", r"^[0-9_-]*+$"),
        gazetteer=Labeler(
            "^(?:AIza|AKIA|ghp_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-)"
        ),
        context=Labeler(
            _any_word_pattern("apikey bearer key password secret token"), DIGEST_CUES
        ),
    ),
    PiiKind(
        "spelled_email",
        r"[\w.](?<![\w.].)[\w.]*+\x20?[\[(]at[\])]\x20?[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)++",
        _contains("[at]", "(at)"),
        regex=Labeler(r"\W[a-z]{2,6}$"),
        gazetteer=Labeler(r"\W(?:com|de|edu|es|fr|net|org|uk)$"),
        context=Labeler(_any_word_pattern("contact email mail write")),
    ),
    PiiKind(
        "person",
        r"\p{Lu}(?<![\p{L}\p{N}].)\p{Ll}++\x20\p{Lu}\p{Ll}++(?![\p{L}\p{N}]|\x20\p{Lu}\p{Ll})",
        _contains(" "),
        regex=Labeler(rf"\x20(?:{'|'.join(FAMILY_NAMES.split())})$", r"^(\S+)\x20\1$"),
        gazetteer=Labeler(
            rf"^(?:{'|'.join(GIVEN_NAMES.split())})\x20",
            _any_word_pattern(NON_PERSON_WORDS),
        ),
        context=Labeler(
            r"(?:\b(?:Dr|Frau|Herr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra)\.?|(?i:\b(?:dear|name is|name:|signed)))\x20$"
        ),
    ),
)

KINDS: Sequence[PiiKind] = (*RULE_BASED_KINDS, *VOTED_KINDS)
