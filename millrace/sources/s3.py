"""Access to S3-compatible object stores, each with its own endpoint and credentials.

Reads and writes use Arrow's client. That client can only list an entire prefix, so this module implements paginated
listing, which also lets tasks list a flat bucket in parallel by key range.
"""

import hashlib
import hmac
import os
import string
import urllib.error
import urllib.request
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote_plus, urlencode, urlsplit
from xml.etree import ElementTree

from pyarrow import fs

SCHEMES = ("s3", "s3a", "s3n")


class StoredObject(NamedTuple):
    """Metadata for one object in a bucket listing."""

    key: str
    size_bytes: int
    modified_micros: int


@dataclass(frozen=True)
class S3Service:
    """An S3 endpoint and the prefix of the environment variables that hold its credentials on the executors.

    With ``credentials="ARCHIVE"``, these are ``ARCHIVE_ACCESS_KEY_ID``, ``ARCHIVE_SECRET_ACCESS_KEY`` and, optionally,
    ``ARCHIVE_SESSION_TOKEN``. Credentials are read on demand, so they never appear in a query plan or log.
    """

    endpoint: str
    credentials: str = "AWS"
    region: str = "us-east-1"
    timeout_seconds: float = 60

    def login(self) -> dict[str, str | None]:
        """Return the credentials as keyword arguments for Arrow's ``S3FileSystem``."""
        return {
            "access_key": os.environ[f"{self.credentials}_ACCESS_KEY_ID"],
            "secret_key": os.environ[f"{self.credentials}_SECRET_ACCESS_KEY"],
            "session_token": os.environ.get(f"{self.credentials}_SESSION_TOKEN"),
        }

    def file_system(self) -> fs.FileSystem:
        """Create an Arrow file system for this store. Its paths start with the bucket name."""
        settings = {
            "endpoint_override": self.endpoint,
            "region": self.region,
            "request_timeout": self.timeout_seconds,
        }
        return fs.S3FileSystem(**self.login(), **settings, allow_bucket_creation=True)

    def objects(
        self, bucket: str, prefix: str, start_after: str = ""
    ) -> Iterator[StoredObject]:
        """Yield the objects under a prefix with keys after ``start_after``, in order. Buffers one page at a time."""
        page_params = {"start-after": start_after} if start_after else {}
        while True:
            query = {
                "list-type": "2",
                "encoding-type": "url",
                "prefix": prefix,
            } | page_params
            url = f"{self.endpoint.rstrip('/')}/{quote(bucket)}?{urlencode(sorted(query.items()), quote_via=quote)}"
            page = ElementTree.fromstring(
                self.fetch(url, self.signed_headers(url, datetime.now(UTC)))
            )
            decode = unquote_plus if page.findtext("{*}EncodingType") == "url" else str
            for item in page.iterfind("{*}Contents"):
                modified = round(
                    datetime.fromisoformat(item.findtext("{*}LastModified")).timestamp()
                    * 1e6
                )
                yield StoredObject(
                    decode(item.findtext("{*}Key")),
                    int(item.findtext("{*}Size")),
                    modified,
                )
            if page.findtext("{*}IsTruncated") != "true":
                return
            page_params = {
                "continuation-token": page.findtext("{*}NextContinuationToken")
            }

    def fetch(self, url: str, headers: dict[str, str]) -> bytes:
        """Send a GET request and return the response body."""
        request = urllib.request.Request(url)
        for name, value in headers.items():
            request.add_unredirected_header(name, value)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.read()
        except urllib.error.HTTPError as error:
            with error:
                raise (FileNotFoundError if error.code == 404 else OSError)(
                    f"{url}: {error}"
                ) from None

    def signed_headers(self, url: str, now: datetime) -> dict[str, str]:
        """Build AWS Signature Version 4 headers for a GET request. The query string must be sorted and URL-encoded."""
        credentials = self.login()
        url_parts = urlsplit(url)
        timestamp = f"{now:%Y%m%dT%H%M%SZ}"
        payload_hash = hashlib.sha256().hexdigest()
        headers = {
            "host": url_parts.netloc,
            "x-amz-content-sha256": payload_hash,
            "x-amz-date": timestamp,
        }
        if credentials["session_token"]:
            headers["x-amz-security-token"] = credentials["session_token"]
        header_names = ";".join(headers)
        header_lines = "".join(f"{name}:{value}\n" for name, value in headers.items())
        request = "\n".join(
            [
                "GET",
                url_parts.path,
                url_parts.query,
                header_lines,
                header_names,
                payload_hash,
            ]
        )
        scope = f"{now:%Y%m%d}/{self.region}/s3/aws4_request"
        string_to_sign = "\n".join(
            [
                "AWS4-HMAC-SHA256",
                timestamp,
                scope,
                hashlib.sha256(request.encode()).hexdigest(),
            ]
        )
        secret = f"AWS4{credentials['secret_key']}".encode()
        signing_inputs = [*scope.split("/"), string_to_sign]
        signature = reduce(
            lambda key, part: hmac.digest(key, part.encode(), "sha256"),
            signing_inputs,
            secret,
        )
        auth = f"Credential={credentials['access_key']}/{scope}, SignedHeaders={header_names}, Signature={signature.hex()}"
        return headers | {"authorization": f"AWS4-HMAC-SHA256 {auth}"}


def compute_split_keys(
    first: str, last: str, until: str | None, alphabet: Collection[str]
) -> list[str]:
    """Return split points for the remaining key range ``(last, until]``, after listing ``first`` through ``last``.

    The listed keys span roughly one character increment at the position where ``first`` and ``last`` diverge, so
    split at each higher character at that position and all earlier ones. Any split points would be correct; these
    tend to produce balanced ranges.
    """
    prefix_length = len(os.path.commonprefix([first, last]))
    split_keys = set()
    for index, char in enumerate(last[: prefix_length + 1]):
        candidates = {*alphabet, *(string.digits if char.isdigit() else "")}
        if char.isascii():
            candidates.add(chr(ord(char) + 1))
        split_keys.update(
            last[:index] + candidate for candidate in candidates if candidate > char
        )
    return sorted(key for key in split_keys if until is None or key < until)
