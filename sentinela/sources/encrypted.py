"""Encrypted CSV files: decrypt whole files on the executors and parse them.

Each file is one AES-GCM ciphertext (12-byte nonce, ciphertext, 16-byte tag) of
a CSV text with a header.  A wrong key or a damaged file gives null and the file
is skipped.  No plaintext is staged on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class NothingDecrypted(RuntimeError):
    """Raised when no input file could be decrypted."""


def decrypted_files(files: DataFrame, key: bytes) -> DataFrame:
    """The files that ``key`` decrypts, with their plain content.

    Raises :class:`NothingDecrypted` when there is none.
    """
    plain = F.try_aes_decrypt(F.col("conteudo"), F.lit(bytearray(key)), F.lit("GCM"), F.lit("DEFAULT"))
    found = files.select("caminho", plain.alias("conteudo")).where(F.col("conteudo").isNotNull())
    if found.isEmpty():
        raise NothingDecrypted("no file could be decrypted with this key")
    return found
