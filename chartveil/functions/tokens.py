"""Hash-based tokenization of identifiers. Tokens are deterministic, so they remain usable as join keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Tokenizer = Callable[[Column], Column]

SHORT_TOKEN_LENGTH = 8

# The last byte of a packed token is a tag for the payload encoding.
_HEX, _TEXT = b"\x00", b"\x01"


def token_sha256(identifier: Column) -> Column:
    """Return the lowercase hex SHA-256 of the identifier string. Unsalted, so small ID spaces can be brute-forced."""
    return F.sha2(identifier.cast("string"), 256)


def token_short(identifier: Column) -> Column:
    """Return a prefix of ``token_sha256``. Never use it as a join key: collisions start at tens of thousands of IDs."""
    return shorten_token(token_sha256(identifier))


def shorten_token(token: Column) -> Column:
    return F.substring(token, 1, SHORT_TOKEN_LENGTH)


def token_md5(identifier: Column) -> Column:
    """Return the legacy MD5 token. Kept only to detect and migrate tokens from earlier releases."""
    return F.md5(identifier.cast("string"))


def pack_token(token: Column) -> Column:
    """Losslessly encode any string as binary, preserving equality. Halves hex tokens to reduce shuffle size."""
    hex_bytes = F.unhex(token)
    packed_text = F.concat(token.cast("binary"), F.lit(_TEXT))
    return F.when(
        F.lower(F.hex(hex_bytes)) == token, F.concat(hex_bytes, F.lit(_HEX))
    ).otherwise(packed_text)


def unpack_token(packed: Column) -> Column:
    """Decode the output of ``pack_token`` back to the original string."""
    payload = F.substring(packed, 1, F.length(packed) - 1)
    return F.when(
        F.substring(packed, -1, 1) == F.lit(_HEX), F.lower(F.hex(payload))
    ).otherwise(payload.cast("string"))


def salted(salt: str) -> Tokenizer:
    """Return a salted tokenizer. Its tokens cannot be guessed or linked to other data releases without ``salt``."""
    if not salt:
        raise ValueError("a salt must not be empty")
    return lambda identifier: token_sha256(
        F.concat(F.lit(f"{salt}:"), identifier.cast("string"))
    )
