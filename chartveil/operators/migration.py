"""Migrate a release to a different tokenization scheme so that it can be joined with newer releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.functions.tokens import (
    Tokenizer,
    pack_token,
    token_md5,
    token_sha256,
    unpack_token,
)
from chartveil.operators.skew import lookup
from chartveil.sources.scratch import DENSE, materialize


def migrate_record_tokens(
    release: DataFrame,
    records: DataFrame,
    patients: DataFrame,
    old_tokenizer: Tokenizer = token_md5,
    new_tokenizer: Tokenizer = token_sha256,
) -> DataFrame:
    """Migrate a release's record and patient tokens using the IDs in the current ``records`` and ``patients``.

    Hashes are irreversible, so the current IDs are hashed with the old tokenizer and joined to the release. All
    released rows are kept. Rows with an unmatched patient get a null patient token and are flagged ``untranslated``.

    Tokens are several times larger than IDs, so old tokens are shuffled in packed form and dropped once matched.
    The matched IDs are materialized in private scratch storage, and tokens are computed when the result is read.
    """
    payload_columns = [
        name
        for name in release.columns
        if name not in ("record_token", "patient_token")
    ]
    record_id = F.col("record_id")
    patient_id = F.col("patient_id")
    record_token = F.col("record_token")
    patient_token = F.col("patient_token")
    patient_lookup = patients.select(
        pack_token(old_tokenizer(patient_id)).alias("patient_token"), patient_id
    )
    record_lookup = records.select(
        pack_token(old_tokenizer(record_id)).alias("record_token"), record_id
    )
    packed = release.withColumns(
        {
            "record_token": pack_token(record_token),
            "patient_token": pack_token(patient_token),
        }
    )
    with_record_ids = packed.join(record_lookup, "record_token", "left").withColumn(
        "record_token", F.when(F.isnull(record_id), record_token)
    )
    row_key = F.struct(record_id, record_token)
    with_ids = lookup(
        with_record_ids,
        patient_lookup,
        "patient_token",
        spread_by=row_key,
        keys_from=packed,
    )
    is_untranslated = F.isnotnull(patient_token) & F.isnull(patient_id)
    staged = materialize(
        with_ids.withColumn("untranslated", is_untranslated).drop("patient_token"),
        **DENSE,
    )
    return staged.select(
        F.when(F.isnull(record_id), unpack_token(record_token))
        .otherwise(old_tokenizer(record_id))
        .alias("old_record_token"),
        new_tokenizer(record_id).alias("record_token"),
        new_tokenizer(patient_id).alias("patient_token"),
        *payload_columns,
        "untranslated",
    )
