"""Identifier detection rules and masking modes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

AUDIT = "audit"
GENERALIZE = "generalize"
FULL = "full"
MODES = (AUDIT, GENERALIZE, FULL)

HIGH = "High"
MEDIUM = "Medium"
LOW = "Low"

# Column name keywords by identifier category. Categories are reported in this order.
KEYWORDS = {
    "Name": "name first_name last_name fname lname full_name patient_name physician pcp doctor provider",
    "Geographic": "address street addr city zip postal county district location",
    "Date": "dob date_of_birth birthdate birth_date admissions_date admission_date discharge_date dod "
    "date_of_death service_date policy_effective_date date timestamp",
    "Phone/Fax": "phone telephone cell mobile fax contact_number",
    "Email": "email email_address e_mail",
    "SSN": "ssn social_security social_security_number sin",
    "Medical Record #": "mrn medical_record record_number record_id chart_number",
    "Health Plan ID": "member_id beneficiary plan_id group_number group_id insurance_id",
    "Account Number": "account_number account_id account_no acct",
    "Certificate/License": "license certificate cert_number license_number",
    "Vehicle ID": "vin vehicle_id license_plate plate_number",
    "Device ID": "device_id device_serial serial_number imei",
    "URL": "url website web_address webpage",
    "IP Address": "ip_address ip_addr",
    "Biometric": "fingerprint biometric voice_print retina",
    "Photo": "photo image photograph picture face",
    "Unique ID": "patient_id unique_id uid guid subject_id",
}

# Regexes by identifier category, matched against the entire trimmed value. Categories are reported in this order.
PATTERNS = {
    "SSN": r"\d{3}-\d{2}-\d{4}",
    "Phone/Fax": r"\(\d{3}\)\s?\d{3}-\d{4}|\d{3}[-.\s]\d{3}[-.\s]\d{4}|\+?1?\s?\d{10}",
    "Email": r"[\w._%+\-]+@[\w.\-]+\.[a-zA-Z]{2,}",
    "Date": r"\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}-\d{1,2}-\d{4}",
    "ZIP": r"\d{5}(-\d{4})?",
    "IP Address": r"(\d{1,3}\.){3}\d{1,3}",
    "URL": r"https?://\S+",
}

# Categories whose values are join keys. They are tokenized so that masked tables can still be joined.
ID_CATEGORIES = ("Unique ID", "Health Plan ID", "Medical Record #", "Account Number")

# Column name keywords that distinguish city columns from street address columns.
CITY_WORDS = ("city", "town", "municipality")
STREET_WORDS = ("address", "street", "addr")

# The category a data steward assigns to a column that contains no PII.
NO_PII_CATEGORY = "none"


def validate_mode(mode: str) -> str:
    """Return ``mode``, or raise ``ValueError`` if it is not one of ``MODES``."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; choose one of {', '.join(MODES)}")
    return mode


@dataclass(frozen=True)
class RuleSet:
    """Configuration for a detection run.

    A keyword flags a column when it is a substring of the lowercased column name. A pattern flags a column
    when its match rate is at least ``threshold`` over the first ``sample_size`` values, or over all values
    if ``sample_size`` is None.
    """

    keywords: Mapping[str, tuple[str, ...]]
    patterns: Mapping[str, str]
    sample_size: int | None = 50
    threshold: float = 0.5

    def __post_init__(self) -> None:
        if self.sample_size is not None and self.sample_size < 1:
            raise ValueError(
                "sample_size must be positive, or None to test every value"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def edited(
        self,
        drop_keywords: Iterable[str] = (),
        add_keywords: Mapping[str, Iterable[str]] | None = None,
        add_patterns: Mapping[str, str] | None = None,
    ) -> RuleSet:
        """Return a copy with site-specific overrides applied. New categories are reported last."""
        dropped_keywords = {word.lower() for word in drop_keywords}
        keywords = {
            category: tuple(word for word in words if word not in dropped_keywords)
            for category, words in self.keywords.items()
        }
        for category, words in (add_keywords or {}).items():
            keywords[category] = (
                *keywords.get(category, ()),
                *(word.lower() for word in words),
            )
        return replace(
            self, keywords=keywords, patterns={**self.patterns, **(add_patterns or {})}
        )

    def values_only(self) -> RuleSet:
        """Return a copy without keywords, for scanning masked data whose column names would still match them."""
        return replace(self, keywords={})

    def full_scan(self) -> RuleSet:
        """Return a copy that scans every value instead of a sample."""
        return replace(self, sample_size=None)


DEFAULT_RULES = RuleSet(
    {category: tuple(words.split()) for category, words in KEYWORDS.items()}, PATTERNS
)
