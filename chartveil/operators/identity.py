"""Identity resolution: link duplicate patient registrations so that each person gets a single token."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.functions.text import extract_digits, bind_once
from chartveil.functions.tokens import Tokenizer, token_sha256
from chartveil.operators.components import connected_components, build_edges_by_key


def normalize_ssn(ssn: Column) -> Column:
    """Return the SSN's digits, or null if there are not exactly nine or all are identical (e.g. 000-00-0000)."""
    return _null_if_placeholder(extract_digits(ssn), 9)


def normalize_phone(phone: Column) -> Column:
    """Return the last ten digits of a phone number, or null if there are fewer or all are identical."""
    return _null_if_placeholder(F.substring(extract_digits(phone), -10, 10), 10)


def _null_if_placeholder(digits: Column, length: int) -> Column:
    def validate(value: Column) -> Column:
        return F.when(
            (F.length(value) == length)
            & (value != F.repeat(F.substring(value, 1, 1), length)),
            value,
        )

    return bind_once(digits, validate)


def link_identities(
    patients: DataFrame, tokenizer: Tokenizer = token_sha256
) -> DataFrame:
    """Map each registration to a person, matching transitively on SSN or on phone number and birth date."""
    match_keys = F.array(
        normalize_ssn(F.col("ssn")),
        F.concat(normalize_phone(F.col("phone")), F.col("dob").cast("string")),
    )
    patient_keys = patients.select(
        "patient_id", F.explode(match_keys).alias("clue")
    ).where("clue IS NOT NULL")
    return assign_person_ids(
        patients, build_edges_by_key(patient_keys, "patient_id", ["clue"]), tokenizer
    )


def assign_person_ids(
    patients: DataFrame, edges: DataFrame, tokenizer: Tokenizer = token_sha256
) -> DataFrame:
    """Map each ``patient_id`` to the lowest ID in its connected component, that ID's token and the component size."""
    return connected_components(
        patients.select("patient_id"), "patient_id", edges
    ).select(
        "patient_id",
        F.col("group_id").alias("person_id"),
        tokenizer(F.col("group_id")).alias("person_token"),
        F.col("group_size").alias("registration_count"),
    )
