"""Protection of resident SSNs: AES encryption and a keyed token.

Keys are supplied by the caller as a keyring DataFrame with columns
`key_id string, key binary` (for example read from a secured location).  A key
reaches the executors as an uncorrelated scalar subquery over that keyring, so
its bytes never appear in a query plan, a log line or an output column.

* `encrypt` uses AES in GCM mode, which is randomized: the same SSN gives
  different bytes each time, so ciphertext is never used to compare SSNs.
* `token` is the lower-case hex HMAC-SHA256 (RFC 2104) of the exact UTF-8
  text, computed from two nested built-in `sha2` calls over the padded key.
  Equal SSNs give equal tokens, which is what uniqueness checks compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate.functions.rules import as_col

KEYRING_SCHEMA = "key_id string, key binary"
_BLOCK = 64  # SHA-256 block size in bytes


def keyring(spark: SparkSession, keys: dict[str, bytes]) -> DataFrame:
    """A keyring DataFrame from key ids to raw key bytes."""
    return spark.createDataFrame([(k, bytearray(v)) for k, v in keys.items()], KEYRING_SCHEMA)


def key_column(ring: DataFrame, key_id: str) -> Column:
    """The key bytes of `key_id` as a scalar subquery column."""
    return ring.filter(F.col("key_id") == F.lit(key_id)).select("key").scalar()


def encrypt(c, ring: DataFrame, key_id: str) -> Column:
    return F.aes_encrypt(as_col(c), key_column(ring, key_id), F.lit("GCM"))


def decrypt(c, ring: DataFrame, key_id: str) -> Column:
    return F.aes_decrypt(as_col(c), key_column(ring, key_id), F.lit("GCM")).cast("string")


def try_decrypt(c, ring: DataFrame, key_id: str) -> Column:
    return F.try_aes_decrypt(as_col(c), key_column(ring, key_id), F.lit("GCM")).cast("string")


def hmac_pads(ring: DataFrame) -> DataFrame:
    """Inner and outer HMAC pads for every key: (key XOR 0x36..) and (key XOR 0x5c..), keys padded to 64 bytes.

    Keys longer than one block are first hashed, as RFC 2104 prescribes.
    """
    k = F.when(F.octet_length("key") > _BLOCK, F.unhex(F.sha2(F.col("key"), 256))).otherwise(F.col("key"))
    padded = F.concat(k, F.unhex(F.repeat(F.lit("00"), F.lit(_BLOCK) - F.octet_length(k))))
    as_bytes = F.transform(F.sequence(F.lit(0), F.lit(_BLOCK - 1)),
                           lambda i: F.conv(F.hex(F.substring(padded, i + 1, 1)), 16, 10).cast("int"))

    def xor_pad(byte: int) -> Column:
        hexes = F.transform(as_bytes, lambda b: F.lpad(F.hex(b.bitwiseXOR(F.lit(byte))), 2, "0"))
        return F.unhex(F.array_join(hexes, ""))

    return ring.select("key_id", xor_pad(0x36).alias("ipad"), xor_pad(0x5C).alias("opad"))


def token(c, ring: DataFrame, key_id: str) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 text of `c` under key `key_id`; NULL for NULL."""
    pads = hmac_pads(ring).filter(F.col("key_id") == F.lit(key_id))
    ipad = pads.select("ipad").scalar()
    opad = pads.select("opad").scalar()
    inner = F.unhex(F.sha2(F.concat(ipad, F.encode(as_col(c), "UTF-8")), 256))
    return F.when(as_col(c).isNotNull(), F.sha2(F.concat(opad, inner), 256))
