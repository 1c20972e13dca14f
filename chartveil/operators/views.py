"""The three masked views that analysts query instead of the raw tables. Their join key is ``patient_token``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.functions.masks import PHONE_PREFIX, SSN_PREFIX
from chartveil.functions.tokens import Tokenizer, token_sha256
from chartveil.operators.constraints import flag_has_parent
from chartveil.operators.policies import PolicyEntry, apply_policy
from chartveil.operators.skew import unmatched_keys
from chartveil.schemas import INSURANCE, MEDICAL_RECORDS, PATIENTS, TableSpec


@dataclass(frozen=True)
class MaskedRelation:
    """A raw table and the masking policy used to publish it. The first policy entry is the tokenized primary key."""

    table: TableSpec
    policy: tuple[PolicyEntry, ...]

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def token(self) -> str:
        return self.policy[0].name

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{entry.name} {'int' if entry.mask == 'year' else 'string'}"
            for entry in self.policy
        )

    def over(
        self, df: DataFrame, patients: DataFrame, tokenizer: Tokenizer = token_sha256
    ) -> DataFrame:
        """Apply the masking policy to the raw rows in ``df``, nullifying foreign keys not found in ``patients``."""
        if self.table is not PATIENTS:
            df = nullify_orphan_keys(
                df, patients, "patient_id", spread_by=self.table.key
            )
        return apply_policy(df, self.policy, tokenizer)


MASKED_PATIENTS = MaskedRelation(
    PATIENTS,
    (
        PolicyEntry("patient_id", "token", "patient_token"),
        PolicyEntry("first_name", "keep_prefix"),
        PolicyEntry("last_name", "constant"),
        PolicyEntry("ssn", "keep_suffix", "masked_ssn", {"prefix": SSN_PREFIX}),
        PolicyEntry("dob", "year", "birth_year"),
        PolicyEntry("gender"),
        PolicyEntry("address", "constant"),
        PolicyEntry("city", "keep_prefix"),
        PolicyEntry("state"),
        PolicyEntry("zip", "zip_prefix", "zip_region"),
        PolicyEntry("phone", "keep_suffix", "masked_phone", {"prefix": PHONE_PREFIX}),
    ),
)

MASKED_RECORDS = MaskedRelation(
    MEDICAL_RECORDS,
    (
        PolicyEntry("record_id", "token", "record_token"),
        PolicyEntry("patient_id", "token", "patient_token"),
        PolicyEntry("admissions_date", "month", "admissions_period"),
        PolicyEntry("diagnosis"),
        PolicyEntry("medication"),
        PolicyEntry("pcp_name", "keep_prefix", "pcp_masked", {"length": 5}),
    ),
)

MASKED_INSURANCE = MaskedRelation(
    INSURANCE,
    (
        PolicyEntry("insurance_id", "token", "insurance_token"),
        PolicyEntry("patient_id", "token", "patient_token"),
        PolicyEntry("insurance_provider"),
        PolicyEntry("member_id", "constant", "member_id_masked", {"text": "MEMXXXXXX"}),
        PolicyEntry(
            "group_number", "constant", "group_number_masked", {"text": "GRPXXXX"}
        ),
        PolicyEntry("policy_effective_date", "year", "policy_effective_year"),
    ),
)

MASKED_CHILDREN = (MASKED_RECORDS, MASKED_INSURANCE)
MASKED_RELATIONS = (MASKED_PATIENTS, *MASKED_CHILDREN)


def nullify_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Set the foreign ``key`` to null in child rows with no matching parent, to avoid dangling tokens."""
    orphan_keys = unmatched_keys(child_df, parent_df, key)
    if orphan_keys is None:
        flagged = flag_has_parent(child_df, parent_df, key, spread_by)
    else:
        orphan_lookup = F.broadcast(orphan_keys.withColumn("has_parent", F.lit(False)))
        flagged = child_df.join(orphan_lookup, key, "left").fillna(True, "has_parent")
    return flagged.withColumn(key, F.when(F.col("has_parent"), F.col(key))).select(
        *child_df.columns
    )


def view_patients(
    patients: DataFrame, tokenizer: Tokenizer = token_sha256
) -> DataFrame:
    return MASKED_PATIENTS.over(patients, patients, tokenizer)


def view_medical_records(
    records: DataFrame, patients: DataFrame, tokenizer: Tokenizer = token_sha256
) -> DataFrame:
    return MASKED_RECORDS.over(records, patients, tokenizer)


def build_insurance_view(
    policies: DataFrame, patients: DataFrame, tokenizer: Tokenizer = token_sha256
) -> DataFrame:
    return MASKED_INSURANCE.over(policies, patients, tokenizer)
