"""Deterministic AES pseudonymisation.

Values become Base64 (standard alphabet, padded, no line breaks) of AES-128 in
ECB mode with PKCS#7 padding over their UTF-8 bytes. ECB maps equal values to equal
ciphertexts, which keeps columns joinable and countable but reveals value
frequencies: the result is pseudonymised, not anonymous.

The key reaches the executors as the value of a one-row subquery, not as a
literal, so neither ``explain`` nor Spark's event log shows it.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KEY_BYTES = 16


def check_key(key: bytes | str) -> bytes:
    """The key as bytes; raises ``ValueError`` unless it is exactly 16 bytes."""
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) != KEY_BYTES:
        raise ValueError(f"AES-128 needs a {KEY_BYTES}-byte key, got {len(raw)} bytes")
    return raw


def key_column(spark: SparkSession, key: bytes | str) -> Column:
    """The checked key for use in expressions, without its value in the plan."""
    return spark.createDataFrame([(bytearray(check_key(key)),)], "key binary").scalar()


def aes_ecb_base64(value: Column, key: Column) -> Column:
    """Base64 ciphertext of ``value`` under a ``key_column``; NULL stays NULL, '' is encrypted too."""
    cipher = F.aes_encrypt(value.cast("string"), key, F.lit("ECB"), F.lit("PKCS"))
    # Spark's base64 wraps lines every 76 characters; a record must stay one line.
    return F.translate(F.base64(cipher), "\r\n", "")
