"""Audit masked data for PII leaks and re-identification risk. Audit results never include the leaked values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.functions.masks import (
    MASK_SUFFIX,
    PHONE_PREFIX,
    extract_year,
    last_four_digits,
    zip_prefix,
)
from chartveil.functions.text import (
    WHITE_SPACE,
    matching_labels,
    missing_to_null,
    normalize_text,
)
from chartveil.functions.tokens import token_sha256
from chartveil.operators.anonymity import QUASI_IDENTIFIERS
from chartveil.operators.skew import lookup
from chartveil.operators.uploads import Uploads
from chartveil.sources.tables import union_all

# PII to search for in the same patient's free text. Values too short to be meaningful are ignored.
PATIENT_PII_COLUMNS = ("ssn", "phone", "last_name", "address")
MIN_PII_LENGTH = 5

# Patterns that count as a leak regardless of whose data they match.
LEAK_PATTERNS = {
    "ssn_shape": "(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
    "date_shape": "(?<![0-9])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9])",
}

_MONTH_PATTERN = r"\b(?:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?|sep(?:t|tember)?"
_MONTH_PATTERN += r"|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)\b\.?"
_DAY_PATTERN = r"\d{1,2}(?:st|nd|rd|th)?\b"
_COMPACT_MONTH = "(?:0[1-9]|1[0-2])"
_COMPACT_DAY = "(?:0[1-9]|[12][0-9]|3[01])"

# Patterns redacted anywhere in free text. Matching is case-insensitive and includes Unicode digits.
ADDRESS_PATTERNS = {
    "url": r"\b(?:https?://|www\.)\S*[^\s.,;:!?)]",
    "email": r"(?<![\w.%+'-])[\w.%+'-]++@[\w-]++(?:\.[\w-]++)++",
}
NUMBER_PATTERNS = {
    "ssn": r"(?<![0-9])\d{3}[-. ]\d{2}[-. ]\d{4}(?![0-9])|(?<![\w.])\d{9}(?!\w)",
    "phone": r"(?<!\d)(?:\+?1[-. ]?)?(?:\(\d{3}\) ?|\d{3}[-. ]?)\d{3}[-. ]?\d{4}(?!\d)(?: ?(?:x|ext\.? ?)\d+)?",
    "foreign_phone": r"\+\d(?:[-. ]?\d){7,14}(?!\d)",
    "ip_address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d)",
    "date_from_year": r"(?<![0-9])\d{4}(?<a>[-/.])\d{1,2}\k<a>\d{1,2}(?![0-9])(?:[ T]\d{2}:\d{2}(?::\d{2})?)?",
    "date_to_year": r"(?<![\d-])\d{1,2}(?<b>[-/.])\d{1,2}\k<b>(?:\d{4}|\d{2})(?!\d)",
    "compact_date": rf"\b(?:(?:19|20)\d\d{_COMPACT_MONTH}{_COMPACT_DAY}|{_COMPACT_MONTH}{_COMPACT_DAY}(?:19|20)\d\d)\b",
    "worded_date": rf"(?:{_MONTH_PATTERN} {_DAY_PATTERN}|\b{_DAY_PATTERN}[- ](?:of )?{_MONTH_PATTERN}),?[- ]\d{{4}}(?!\d)",
}


def find_free_text_leaks(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Return one row per ``record_token`` and ``leak`` type found in the diagnosis, which is published verbatim."""
    diagnoses = _join_patient_pii(
        records.where("diagnosis IS NOT NULL"), patients
    ).withColumn("text", F.lower("diagnosis"))
    leaks = diagnoses.select(
        "record_id", F.explode(_detect_leak_types(F.col("text"))).alias("leak")
    )
    return leaks.select(token_sha256(F.col("record_id")).alias("record_token"), "leak")


def scrub_free_text(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Redact the patient's own PII and all identifier pattern matches from each record's diagnosis.

    Only the matching spans are replaced, and they cover everything ``find_free_text_leaks`` detects. The number
    patterns are applied again in a second pass because redacting a PII value can expose a new match.
    """
    diagnosis = F.col("diagnosis")
    lowered = F.col("lowered")
    replacement = F.lit(MASK_SUFFIX)
    address_regex, number_regex = (
        "|".join(patterns.values()) for patterns in (ADDRESS_PATTERNS, NUMBER_PATTERNS)
    )

    def escape_if_present(name: str) -> Column:
        escaped = F.regexp_replace(name, r"([^\p{L}\p{N}])", r"\\$1")
        # Lowercasing U+0130 adds a combining dot. Make it optional, since only already-lowercased text contains it.
        return F.when(
            F.contains(lowered, name),
            F.replace(escaped, F.lit("\u0307"), F.lit("\u0307?")),
        )

    # Include only the PII present in the text, so most rows share the same regex and it is compiled once for them.
    pii_regex = F.nullif(
        F.concat_ws("|", *map(escape_if_present, PATIENT_PII_COLUMNS)), F.lit("")
    )
    combined_regex = F.concat_ws(
        "|", F.lit(f"(?iU){address_regex}"), "details", F.lit(number_regex)
    )
    scrubbed = F.regexp_replace(
        F.regexp_replace(diagnosis, combined_regex, replacement),
        F.lit(f"(?iU){number_regex}"),
        replacement,
    )
    may_contain_pii = F.isnotnull("details") | lowered.rlike(r"[\p{Nd}@]|://|www\.")
    return (
        _join_patient_pii(records, patients)
        .withColumn("lowered", F.lower(diagnosis))
        .withColumn("details", pii_regex)
        .withColumn("diagnosis", F.when(may_contain_pii, scrubbed).otherwise(diagnosis))
        .select(*records.columns)
    )


def _join_patient_pii(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Join each record to its patient's trimmed, lowercased PII. Values that are too short become null."""
    normalized = patients.select(
        "patient_id",
        *(normalize_text(F.col(name)).alias(name) for name in PATIENT_PII_COLUMNS),
    )
    patient_pii = normalized.withColumns(
        {
            name: F.when(F.length(name) >= MIN_PII_LENGTH, F.lower(name))
            for name in PATIENT_PII_COLUMNS
        }
    )
    return lookup(records, patient_pii, "patient_id", spread_by="record_id")


def _detect_leak_types(lowered: Column) -> Column:
    pii_matches = {name: F.contains(lowered, name) for name in PATIENT_PII_COLUMNS}
    pattern_matches = {
        name: lowered.contains("-") & lowered.rlike(pattern)
        for name, pattern in LEAK_PATTERNS.items()
    }
    return matching_labels(pii_matches | pattern_matches)


def compute_linkage_exposure(forms: DataFrame, masked_patients: DataFrame) -> DataFrame:
    """Count the masked patients matching each identified form, with and without the last four phone digits.

    Forms are joined to equivalence class counts rather than patient rows, so common profiles cause no fan-out.
    """
    null_if_missing = missing_to_null()
    profiles = forms.select(
        "form_no",
        extract_year(F.col("dob")).cast("int").alias("birth_year"),
        normalize_text(null_if_missing(F.col("gender"))).alias("gender"),
        zip_prefix(normalize_text(null_if_missing(F.col("zip")))).alias("zip_region"),
        F.concat(F.lit(PHONE_PREFIX), last_four_digits(F.col("mobile"))).alias(
            "masked_phone"
        ),
    )
    keys_by_metric = {
        "candidates": QUASI_IDENTIFIERS,
        "candidates_with_tail": (*QUASI_IDENTIFIERS, "masked_phone"),
    }
    for metric, join_keys in keys_by_metric.items():
        profiles = lookup(
            profiles,
            masked_patients.groupBy(*join_keys).agg(F.count("*").alias(metric)),
            join_keys,
            spread_by="form_no",
        )
    counts = profiles.select("form_no", *keys_by_metric).fillna(0, list(keys_by_metric))
    return counts.withColumn(
        "singled_out", F.expr("candidates = 1 OR candidates_with_tail = 1")
    )


def locate_patients(
    target_patients: DataFrame, tables: Mapping[str, DataFrame], uploads: Uploads
) -> DataFrame:
    """Count the rows that still reference each of ``target_patients``, per table or upload.

    ``tables`` are searched by their ``patient_id``, which may be numeric or a string. Uploads are searched in
    every column, and each upload is reported separately.
    """
    ids_in_row = F.array_distinct(
        F.array_remove(F.transform("cells", _canonical_id_text), "")
    )
    upload_refs = uploads.within_headers().rows.select(
        F.explode(ids_in_row).alias("id"), "upload_id"
    )
    refs_by_source = {
        name: table.select(
            _normalize_patient_id(table).alias("patient_id"),
            F.lit(None).cast("bigint").alias("upload_id"),
        )
        for name, table in tables.items()
    }
    refs_by_source["upload_rows"] = upload_refs.selectExpr(
        "try_cast(id AS bigint) AS patient_id", "upload_id"
    )
    ref_counts = (
        union_all(
            df.withColumn("found_in", F.lit(name))
            for name, df in refs_by_source.items()
        )
        .groupBy("patient_id", "found_in", "upload_id")
        .agg(F.count("*").alias("row_count"))
    )
    # With few target patients, Spark pushes the semi join below the aggregation and shuffles only their rows.
    return lookup(
        ref_counts,
        target_patients.select("patient_id"),
        "patient_id",
        spread_by="upload_id",
        how="left_semi",
    )


def _normalize_patient_id(table: DataFrame) -> Column:
    patient_id = F.col("patient_id")
    return (
        _canonical_id_text(patient_id).try_cast("bigint")
        if dict(table.dtypes)["patient_id"] == "string"
        else patient_id
    )


def _canonical_id_text(text: Column) -> Column:
    """Return the trimmed ``text`` if it is an integer with no plus sign or leading zeros, else an empty string."""
    return F.regexp_extract(
        text, rf"\A[{WHITE_SPACE}]*+(0|-?[1-9][0-9]*+)[{WHITE_SPACE}]*+\z", 1
    )
