"""Jobs that publish and refresh the masked relations in the analytics zone and release data to recipients."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.functions.tokens import salted
from chartveil.jobs.exporting import export_tables
from chartveil.jobs.loading import load_landed_lines, merge_patient_changes
from chartveil.jobs.together import map_concurrently
from chartveil.operators.migration import migrate_record_tokens
from chartveil.operators.policies import PolicyEntry, apply_policy
from chartveil.operators.screening import bloom_prefilter
from chartveil.operators.skew import lookup
from chartveil.operators.views import (
    MASKED_CHILDREN,
    MASKED_PATIENTS,
    MASKED_RECORDS,
    MASKED_RELATIONS,
    MaskedRelation,
)
from chartveil.schemas import PATIENTS
from chartveil.sources.scratch import materialize
from chartveil.sources.store import DELETED, StoredTable, save_table
from chartveil.sources.tables import create_local_df, union_all
from chartveil.sources.zones import Warehouse, Zone


def masked_table(warehouse: Warehouse, relation: MaskedRelation) -> StoredTable:
    """Return the analytics zone table that stores a masked relation."""
    return StoredTable(
        warehouse.spark,
        warehouse.analytics.path(relation.name),
        relation.ddl,
        [relation.token],
    )


def publish_masked_tables(warehouse: Warehouse) -> None:
    """Rebuild the three masked relations from the raw zone and check that the analytics zone holds nothing else."""
    patients = warehouse.raw_rows(PATIENTS)

    def publish_relation(relation: MaskedRelation) -> None:
        table = masked_table(warehouse, relation)
        table.replace(relation.over(warehouse.raw_rows(relation.table), patients))
        warehouse.analytics.expose(relation.name, table)

    map_concurrently(warehouse.spark, publish_relation, MASKED_RELATIONS)
    existing_names = {
        *warehouse.analytics.relations(),
        *warehouse.analytics.stored_names(),
    }
    unexpected_names = existing_names - {relation.name for relation in MASKED_RELATIONS}
    if unexpected_names:
        raise RuntimeError(
            f"{warehouse.analytics.name} holds more than the masked relations: {sorted(unexpected_names)}"
        )


def register_published_tables(warehouse: Warehouse) -> None:
    """Register the published relations in a session that does not share the publishing session's catalog."""
    for relation in MASKED_RELATIONS:
        table = masked_table(warehouse, relation)
        if not table.commits():
            raise FileNotFoundError(f"nothing has been published in {table.folder}")
        warehouse.analytics.expose(relation.name, table)


def load_and_publish(
    warehouse: Warehouse, lines: DataFrame, export_dir: str
) -> dict[str, str]:
    """Load landed lines, publish the masked relations and export them as CSV. Return each export's directory.

    Every step is idempotent, so an interrupted job can simply be rerun.
    """
    load_landed_lines(warehouse, lines)
    publish_masked_tables(warehouse)
    relations = {
        relation.name: masked_table(warehouse, relation).read()
        for relation in MASKED_RELATIONS
    }
    return export_tables(warehouse.spark, relations, export_dir)


def profile_zone(zone: Zone) -> DataFrame:
    """Return the row, null and distinct counts of every column of every relation in a zone."""
    relations = {name: zone.read(name) for name in zone.relations()}
    values = union_all(
        df.select(
            F.lit(name).alias("relation_name"),
            F.posexplode(
                F.array(*(df[column].cast("string") for column in df.columns))
            ).alias("index", "value"),
        )
        for name, df in relations.items()
    )
    counts = (
        values.groupBy("relation_name", "index", "value")
        .count()
        .groupBy("relation_name", F.expr("index + 1 AS column_no"))
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
        )
    )
    columns_df = create_local_df(
        zone.spark,
        [
            (name, column_no, column)
            for name, df in relations.items()
            for column_no, column in enumerate(df.columns, 1)
        ],
        "relation_name string, column_no int, column_name string",
    )
    return columns_df.join(counts, ["relation_name", "column_no"], "left").fillna(0)


def refresh_incrementally(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Merge changes into the patients table and update only the affected rows of the published relations.

    The patient token on admissions and policies is set when the patient is inserted and nulled when the
    patient is deleted. Returns those rows as ``relation_name``, ``row_token``, ``token_before`` and ``token_after``.
    """
    merged = materialize(merge_patient_changes(warehouse, changes))
    remasked = apply_policy(merged, [*MASKED_PATIENTS.policy, PolicyEntry(DELETED)])
    _merge_changed_rows(warehouse, MASKED_PATIENTS, remasked)
    changed_keys = merged.select(PATIENTS.key, DELETED)
    return union_all(
        map_concurrently(
            warehouse.spark,
            lambda child: _refresh_patient_tokens(warehouse, child, changed_keys),
            MASKED_CHILDREN,
        )
    )


def _refresh_patient_tokens(
    warehouse: Warehouse, relation: MaskedRelation, changed_keys: DataFrame
) -> DataFrame:
    candidates = bloom_prefilter(
        warehouse.raw_rows(relation.table), changed_keys, PATIENTS.key
    )
    affected = lookup(
        candidates, changed_keys, PATIENTS.key, relation.table.key, how="inner"
    )
    relinked = affected.withColumn(
        PATIENTS.key, F.when(~F.col(DELETED), F.col(PATIENTS.key))
    )
    remasked = materialize(apply_policy(relinked, relation.policy)).withColumn(
        DELETED, F.lit(False)
    )
    return _merge_changed_rows(warehouse, relation, remasked).select(
        F.lit(relation.name).alias("relation_name"),
        F.col(relation.token).alias("row_token"),
        F.col("before.patient_token").alias("token_before"),
        F.col("patient_token").alias("token_after"),
    )


def _merge_changed_rows(
    warehouse: Warehouse, relation: MaskedRelation, updates: DataFrame
) -> DataFrame:
    """Merge the ``updates`` that differ from the published rows and return them with the old row as ``before``.

    ``updates`` should be materialized. The published table is Bloom-filtered on their tokens to limit the shuffle.
    """
    table = masked_table(warehouse, relation)
    row_struct = F.struct(*table.schema.names)
    candidates = table.read(lambda df: bloom_prefilter(df, updates, relation.token))
    published = candidates.join(updates, relation.token, "left_semi").select(
        relation.token, row_struct.alias("before")
    )
    is_changed = ~F.when(~F.col(DELETED), row_struct).eqNullSafe(F.col("before"))
    changed = materialize(
        updates.join(published, relation.token, "left").where(is_changed)
    )
    if not changed.isEmpty():
        table.merge(changed)
    warehouse.analytics.expose(relation.name, table)
    return changed


def release_to_recipients(
    patients: DataFrame, records: DataFrame, salts: Mapping[str, str], output_dir: str
) -> dict[str, dict[str, DataFrame]]:
    """Write masked patients and admissions for each recipient, tokenized with that recipient's salt.

    Tokens can be joined within a release but not across releases. Returns the written relations by recipient and name.
    """
    if len(set(salts.values())) < len(salts):
        raise ValueError("recipients who share a salt could link their releases")
    tokenizers = {recipient: salted(salt) for recipient, salt in salts.items()}

    def write_release(recipient: str) -> dict[str, DataFrame]:
        folder = f"{output_dir}/{recipient}"
        tokenizer = tokenizers[recipient]
        return {
            relation.name: save_table(
                relation.over(df, patients, tokenizer), f"{folder}/{relation.name}"
            )
            for relation, df in ((MASKED_PATIENTS, patients), (MASKED_RECORDS, records))
        }

    return dict(
        zip(salts, map_concurrently(patients.sparkSession, write_release, salts))
    )


def migrate_release(
    release: DataFrame, records: DataFrame, patients: DataFrame, output_dir: str
) -> DataFrame:
    """Rewrite a release of admissions, replacing its legacy MD5 tokens with current tokens.

    The written release contains no legacy tokens. The returned rows keep them as an audit trail of the migration.
    """
    migrated = migrate_record_tokens(release, records, patients)
    save_table(migrated.select(*release.columns), output_dir)
    return migrated
