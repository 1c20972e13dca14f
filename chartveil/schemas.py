"""Schema definitions for the three raw tables and their related input feeds."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is the maximum string length, in code points."""

    name: str
    type: str = "string"
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A raw table's schema: its CSV fields, in order, and an optional surrogate key assigned at load time."""

    name: str
    fields: tuple[Field, ...]
    serial: str | None = None

    @property
    def key(self) -> str:
        return self.serial or self.fields[0].name

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self._stored_fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self._stored_fields)

    @property
    def _stored_fields(self) -> tuple[Field, ...]:
        return (
            (Field(self.serial, "bigint"), *self.fields) if self.serial else self.fields
        )


PATIENTS = TableSpec(
    "patients",
    (
        Field("patient_id", "bigint"),
        Field("first_name", max_length=50),
        Field("last_name", max_length=50),
        Field("ssn", max_length=11),
        Field("dob", "date"),
        Field("gender", max_length=50),
        Field("address", max_length=100),
        Field("city", max_length=25),
        Field("state", max_length=2),
        Field("zip", max_length=10),
        Field("phone", max_length=25),
    ),
)

MEDICAL_RECORDS = TableSpec(
    "medical_records",
    (
        Field("patient_id", "bigint"),
        Field("admissions_date", "date"),
        Field("diagnosis"),
        Field("medication", max_length=100),
        Field("pcp_name", max_length=100),
    ),
    serial="record_id",
)

INSURANCE = TableSpec(
    "insurance",
    (
        Field("patient_id", "bigint"),
        Field("insurance_provider", max_length=100),
        Field("member_id", max_length=20),
        Field("group_number", max_length=20),
        Field("policy_effective_date", "date"),
    ),
    serial="insurance_id",
)

# Tables are listed in load order, with parent tables before child tables.
CHILD_TABLES = (MEDICAL_RECORDS, INSURANCE)
RAW_TABLES = (PATIENTS, *CHILD_TABLES)

# String columns of the front desk intake form, in file order.
FORM_FIELDS = tuple("""
    patient_id mrn full_name dob ssn gender ethnicity street_address city county state zip mobile email
    alt_contact member_id acct_no license_number vehicle_id device_id portal_url ip_address fingerprint_ref
    photo_file nursing_unit weight_kg date_of_death legacy_ref notes spare_field
    """.split())

INTAKE_FORMS_DDL = "form_no bigint, submitted_at timestamp_ntz, " + ", ".join(
    f"{name} string" for name in FORM_FIELDS
)
PATIENT_CHANGES_DDL = (
    f"change_id bigint, change_type string, changed_at timestamp_ntz, {PATIENTS.ddl}"
)
LANDING_LINES_DDL = "line_id bigint, file_name string, target_table string, line_no bigint, csv_text string"
UPLOAD_ROWS_DDL = "upload_id bigint, row_no bigint, cells array<string>"
