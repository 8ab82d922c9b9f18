"""A fake ``urlopen`` for testing the HTTP transport without a network or a server."""

from __future__ import annotations

import io
import json
import os
import time
from collections.abc import Mapping
from dataclasses import dataclass
from email.message import Message
from pathlib import Path
from unittest import mock
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlparse
from urllib.response import addinfourl

from matchflow.sources.api import API_KEY_ENV_VAR, FeedResponse, HttpTransport

# The URL and API key are dummy values.
FEED_URL = "https://feed.invalid/tennis/"
ACCESS_KEY = "made up/key"


@dataclass(frozen=True)
class FakeFeed:
    """A fake transport that responds with the first entry in ``answers`` whose key is a substring of the URL.

    Each entry is a result payload, an HTTP error status or an exception. Calls come from multiple processes,
    so they are logged to a file.
    """

    journal: Path
    answers: Mapping[str, object]

    def __call__(self, request: Mapping, timeout: float) -> FeedResponse:
        with mock.patch.dict(os.environ, {API_KEY_ENV_VAR: ACCESS_KEY}):
            return HttpTransport(FEED_URL, self._open)(request, timeout)

    def calls(self) -> list[dict]:
        return [json.loads(line) for line in self.journal.read_text().splitlines()]

    def _open(self, url: str, timeout: float) -> addinfourl:
        call = dict(parse_qsl(urlparse(url).query), timeout=timeout, at=time.time())
        with self.journal.open("a") as log_file:
            log_file.write(json.dumps(call) + "\n")
        response = next(
            (
                response
                for url_part, response in self.answers.items()
                if url_part in url
            ),
            [],
        )
        if isinstance(response, Exception):
            raise response
        if isinstance(response, int):
            raise HTTPError(
                url,
                response,
                "Refused",
                Message(),
                io.BytesIO(f"Refused {url}".encode()),
            )
        return addinfourl(
            io.BytesIO(json.dumps({"success": 1, "result": response}).encode()),
            Message(),
            url,
            200,
        )
