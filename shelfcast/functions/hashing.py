"""Deterministic pseudorandom values and HMAC tokens."""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2, shiftrightunsigned, unhex, xxhash64

_DOUBLE_BITS = 53

# Block size of SHA-256 and the inner and outer pad bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def keyed_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the keys.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    bits = shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def derive_hmac_pads(secret: bytes) -> dict[str, bytes]:
    """Derive the ``inner`` and ``outer`` padded keys for :func:`hmac_sha256`."""
    if len(secret) > _BLOCK_BYTES:
        secret = hashlib.sha256(secret).digest()
    padded_key = secret.ljust(_BLOCK_BYTES, b"\0")
    return {
        "inner": bytes(byte ^ _INNER_PAD for byte in padded_key),
        "outer": bytes(byte ^ _OUTER_PAD for byte in padded_key),
    }


def hmac_sha256(message: Column, pads: Column) -> Column:
    """Return the HMAC-SHA256 hex digest. ``pads`` is a struct of :func:`derive_hmac_pads` keys."""
    inner_digest = unhex(sha2(concat(pads["inner"], message.cast("binary")), 256))
    return sha2(concat(pads["outer"], inner_digest), 256)
