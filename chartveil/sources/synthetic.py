"""Generate synthetic patients, admissions and policies at any scale, to test loading and masking without real data.

Every value is derived from a hash of the seed and the row key, so generation needs no shuffle and is
deterministic regardless of partitioning. The tables match the CSV layout that the loaders expect.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartveil.functions.draws import RowRandom

START_DATE = date(2020, 1, 1)
MIN_AGE, MAX_AGE = 18, 100
MAX_VISITS = 5
PATIENTS_PER_TASK = 1_000_000

# Sampling weight of each gender, in percent.
GENDER_WEIGHTS = {"Male": 48, "Female": 48, "Non-Binary": 2, "Prefer Not to Say": 2}

# Postal abbreviations of the 50 US states.
STATES = """
    AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO
    MT NE NV NH NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY
""".split()

# All values below are fictitious. Patient names are built from a prefix and a suffix.
FIRST_NAME_PREFIXES = "Al Bren Cal Dar El Fen Gal Hal Is Jor Kel Lor Mar Nor Or Per Ros Sel Tor Val".split()
FIRST_NAME_SUFFIXES = "a an ella en ia ina is o on wyn".split()
LAST_NAME_PREFIXES = "Ash Birk Cald Dun Ever Farl Grim Holl Ink Kest Lang Mer Nett Oak Pell Quin Rav Stan Thorn Wex".split()
LAST_NAME_SUFFIXES = "brook combe dale ford gate holt ley more stead wick".split()
STREETS = "Alder Beacon Cinder Dovetail Ember Foxglove Granary Heron Juniper Lantern Meadow Orchard".split()
STREET_SUFFIXES = "Avenue Court Lane Road Street Way".split()
CITIES = """
    Amberlow Brackwater Cindervale Dunmarrow Eastwhistle Fernhollow Glimmerton Harrowmere Ivorybend Jasperwick
    Kettlemoor Larkspire Mossharbor Northquill Otterglen Pebblemouth Quarrydown Rushenfield Saltmeadow Thistlebury
""".split()
DIAGNOSES = (
    "Acute velmaritis",
    "Brantic fever",
    "Chronic dorvalgia",
    "Essential quillosis",
    "Fennick syndrome",
    "Halvoric anemia",
    "Lumbar tessopathy",
    "Marnitis",
    "Recurrent oskemia",
    "Seasonal pellurosis",
)
MEDICATIONS = """
    Avelorin Brintazol Corvexine Dulmapril Estrovane Fenlorax Galtamide Hexorvan Ilvastine Jorazepan
""".split()
PHYSICIANS = (
    "Dr. Alena Wexford",
    "Dr. Brenan Thorngate",
    "Dr. Calia Stanmore",
    "Dr. Daro Ravholt",
    "Dr. Elwyn Quinley",
    "Dr. Fenella Pellwick",
    "Dr. Galen Oakstead",
    "Dr. Halina Nettcombe",
    "Dr. Isan Merdale",
    "Dr. Joris Langbrook",
)
INSURERS = (
    "Anvil Ridge Mutual",
    "Brightmoor Health Plan",
    "Copperleaf Assurance",
    "Driftwood Benefit Society",
    "Evenkeel Care",
    "Farlight Medical Cover",
    "Greystile Mutual",
    "Hearthwell Health Plan",
    "Ironvale Assurance",
    "Juniper Sound Care",
)


@dataclass(frozen=True)
class SyntheticRegister:
    """Generator of three related tables for ``count`` patients, with IDs starting at 1, as of the date ``as_of``."""

    spark: SparkSession
    count: int
    seed: int = 42
    as_of: date = field(default_factory=date.today)
    partitions: int | None = None

    def __post_init__(self) -> None:
        if self.count < 0:
            raise ValueError("count must not be negative")
        if self.as_of < START_DATE:
            raise ValueError(f"as_of must not be before {START_DATE}")

    def patients(self) -> DataFrame:
        rng = RowRandom(self.seed, "patient_id")
        min_dob = F.date_add(F.add_months(F.lit(self.as_of), -12 * (MAX_AGE + 1)), 1)
        max_dob = F.add_months(F.lit(self.as_of), -12 * MIN_AGE)
        columns = {
            "first_name": _concat_parts(
                rng.choice("given", FIRST_NAME_PREFIXES),
                rng.choice("given end", FIRST_NAME_SUFFIXES),
            ),
            "last_name": _concat_parts(
                rng.choice("family", LAST_NAME_PREFIXES),
                rng.choice("family end", LAST_NAME_SUFFIXES),
            ),
            "ssn": F.concat_ws(
                "-",
                rng.integer("ssn area", 100, 899),
                rng.integer("ssn group", 10, 99),
                rng.integer("ssn serial", 1000, 9999),
            ),
            "dob": rng.day("dob", min_dob, max_dob),
            "gender": rng.weighted_choice("gender", GENDER_WEIGHTS),
            "address": F.concat_ws(
                " ",
                rng.integer("house", 1, 9999),
                rng.choice("street", STREETS),
                rng.choice("kind", STREET_SUFFIXES),
            ),
            "city": rng.choice("city", CITIES),
            "state": rng.choice("state", STATES),
            "zip": _concat_parts(rng.integer("zip", 10000, 99999)),
            "phone": _concat_parts(
                "(",
                rng.integer("phone area", 100, 999),
                ") ",
                rng.integer("phone exchange", 200, 999),
                "-",
                rng.integer("phone line", 1000, 9999),
            ),
        }
        return self._patient_ids().withColumns(columns)

    def medical_records(self) -> DataFrame:
        """Generate one to five admissions per patient."""
        visit_count = RowRandom(self.seed, "patient_id").integer(
            "visits", 1, MAX_VISITS
        )
        rng = RowRandom(self.seed, "patient_id", "visit")
        columns = {
            "admissions_date": rng.day("admitted", START_DATE, self.as_of),
            "diagnosis": rng.choice("diagnosis", DIAGNOSES),
            "medication": rng.choice("medication", MEDICATIONS),
            "pcp": rng.choice("pcp", PHYSICIANS),
        }
        visits_df = self._patient_ids().withColumn(
            "visit", F.explode(F.sequence(F.lit(1), visit_count))
        )
        return visits_df.withColumns(columns).drop("visit")

    def insurance(self) -> DataFrame:
        """Generate one insurance policy per patient."""
        rng = RowRandom(self.seed, "patient_id")
        columns = {
            "provider": rng.choice("insurer", INSURERS),
            "member_id": _concat_parts("MEM", rng.integer("member", 100000, 999999)),
            "group_number": _concat_parts("GRP", rng.integer("group", 1000, 9999)),
            "policy_effective_date": rng.day("effective", START_DATE, self.as_of),
        }
        return self._patient_ids().withColumns(columns)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "patients": self.patients(),
            "medical_records": self.medical_records(),
            "insurance": self.insurance(),
        }

    def _patient_ids(self) -> DataFrame:
        num_partitions = self.partitions or max(
            self.spark.sparkContext.defaultParallelism, self.count // PATIENTS_PER_TASK
        )
        return self.spark.range(1, self.count + 1, numPartitions=num_partitions).toDF(
            "patient_id"
        )


def _concat_parts(*parts: Column | str) -> Column:
    return F.concat_ws("", *map(F.lit, parts))
