"""Compliance reports covering findings, scores and masking actions. Reports never contain cell values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.functions.text import case_when, case_by_key
from chartveil.operators.actions import PASSTHROUGH, mode_used, resolve_actions
from chartveil.operators.detection import has_category
from chartveil.operators.scoring import compare_scores, with_risk_status
from chartveil.rules import AUDIT, FULL, GENERALIZE, ID_CATEGORIES

# Audit mode reports the first matching recommendation.
RECOMMENDATIONS = {
    "SSN": "Mask the social security numbers down to their last four digits.",
    "Name": "Redact the names, or generalize them to initials.",
    "Date": "Keep only the year of each date.",
    "Phone/Fax": "Mask the phone numbers down to their last four digits.",
    "ZIP": "Keep only the first three digits of each ZIP code.",
    "Geographic": "Redact the places.",
}
DEFAULT_RECOMMENDATION = "Treat this column before the data is shared."

# Generalize mode reports every matching topic.
GENERALIZATIONS = {
    "SSN": "social security numbers keep four digits",
    "Phone/Fax": "phone numbers keep four digits",
    "Date": "dates keep their year",
    "Name": "names keep an initial",
    "ZIP": "ZIP codes keep three digits",
    "Geographic": "places other than cities are redacted",
    "ID": "keys become short tokens",
}
NO_GENERALIZATION = "Generalize mode has no mask for this kind of identifier."
FULL_TREATMENT = "Treated by the rules of Full mode, like every flagged column."
UNDEFINED_TREATMENT = (
    "The requested mode does not exist, so the rules of Full mode were used."
)

# Score breakdown fields in a report's risk section.
DEDUCTION_COLUMNS = (
    "high_count",
    "medium_count",
    "high_points",
    "medium_points",
    "deductions",
)

DISCLAIMER = (
    "This report comes from automatic rules that can miss or mistake identifiers. "
    "It does not establish legal compliance and replaces no professional review."
)


def recommendation_category(default: str) -> Column:
    """Return the category of a finding's audit recommendation, or null for an unflagged column."""
    topic = case_when(
        (has_category(category), category) for category in RECOMMENDATIONS
    ).otherwise(default)
    return F.when(F.col("flagged"), topic)


def recommendation_text() -> Column:
    """Return the audit recommendation for a finding, or null for an unflagged column."""
    recommendation = case_when(
        (has_category(category), text) for category, text in RECOMMENDATIONS.items()
    )
    return F.when(F.col("flagged"), recommendation.otherwise(DEFAULT_RECOMMENDATION))


def describe_actions(findings: DataFrame) -> DataFrame:
    """Add the ``description`` and ``topics`` of the action that each finding's ``mask_mode`` recommends or applies."""
    topic_matches = {
        topic: has_category(*(ID_CATEGORIES if topic == "ID" else [topic]))
        for topic in GENERALIZATIONS
    }
    topics = F.concat_ws(
        ", ", *(F.when(topic_matches[topic], topic) for topic in GENERALIZATIONS)
    )
    phrases = F.concat_ws(
        "; ",
        *(
            F.when(topic_matches[topic], phrase)
            for topic, phrase in GENERALIZATIONS.items()
        ),
    )
    mode = F.coalesce("mask_mode", F.lit(FULL))
    return findings.withColumns(
        {
            "topics": case_by_key(
                mode,
                {
                    AUDIT: recommendation_category("general"),
                    GENERALIZE: _default_if_empty(topics, "general"),
                    FULL: "all",
                },
            ).otherwise("undefined"),
            "description": case_by_key(
                mode,
                {
                    AUDIT: recommendation_text(),
                    GENERALIZE: _default_if_empty(phrases, NO_GENERALIZATION),
                    FULL: FULL_TREATMENT,
                },
            ).otherwise(UNDEFINED_TREATMENT),
        }
    )


def build_compliance_reports(
    datasets: DataFrame,
    findings: DataFrame,
    key: str,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Build one nested row per dataset with summary, risk, scores, findings, actions and disclaimer sections.

    ``datasets`` must contain ``key``, ``dataset_name``, ``row_count`` and ``mask_mode``, and ``findings`` must use
    the same mode. Array sizes are bounded by the dataset's column count. Flagged columns that the mode leaves
    unmasked are listed alongside the residual score, which does not account for them.
    """
    described = describe_actions(resolve_actions(findings)).fillna("", "column_name")
    is_flagged = F.col("flagged")
    column_lists = {
        "flagged": _collect_columns_where(
            is_flagged, "phi_types", "methods", "confidence"
        ),
        "clean": _collect_columns_where(~is_flagged),
        "treated": _collect_columns_where(is_flagged, "mask_action", "description"),
        "unmasked": _collect_columns_where(F.col("mask_action") == PASSTHROUGH),
    }
    scored = compare_scores(
        datasets,
        described,
        key,
        *(columns.alias(name) for name, columns in column_lists.items()),
    )
    with_status = with_risk_status(scored, "grade_before")
    report_data = with_status.withColumns(
        {name: F.coalesce(name, F.array()) for name in column_lists}
    )
    mode = mode_used(F.col("mask_mode"))
    sections = {
        "generated_at": (
            F.current_timestamp() if generated_at is None else F.lit(generated_at)
        ),
        "summary": F.struct(
            "dataset_name",
            mode.alias("mode"),
            "row_count",
            F.expr("size(flagged) + size(clean) AS column_count"),
            F.expr("size(flagged) AS flagged_count"),
        ),
        "risk": F.struct("severity", "verdict", *DEDUCTION_COLUMNS),
        "scores": F.struct(
            "score_before",
            "grade_before",
            "score_after",
            "grade_after",
            "improvement",
            F.expr("unmasked.column_name AS left_unmasked"),
        ),
        "findings": F.struct("flagged", F.expr("clean.column_name AS clean")),
        "actions": F.struct(
            F.when(mode == AUDIT, "Recommendations")
            .otherwise("Actions")
            .alias("heading"),
            F.expr("treated AS columns"),
        ),
        "disclaimer": F.lit(DISCLAIMER),
    }
    return report_data.select(
        key, *(section.alias(name) for name, section in sections.items())
    )


def build_report_overview(reports: DataFrame, key: str) -> DataFrame:
    """Flatten each report into one row, formatting its flagged and clean columns as strings."""
    flagged_labels = F.transform(
        "findings.flagged",
        lambda column: F.format_string(
            "%s: %s (%s)",
            column.column_name,
            F.array_join(column.phi_types, ", "),
            column.confidence,
        ),
    )
    return reports.select(
        key,
        "summary.*",
        "scores.*",
        _join_texts(flagged_labels, "; ").alias("flagged_columns"),
        _join_texts(F.col("findings.clean"), ", ").alias("clean_columns"),
    )


def report_text() -> Column:
    """Render a row from ``build_compliance_reports`` as a Markdown document."""
    before_text = F.format_string(
        "%d (%s)", "scores.score_before", "scores.grade_before"
    )
    scores_text = F.when(
        F.isnull("scores.score_after"),
        F.format_string("- Audit score: %s", before_text),
    ).otherwise(
        F.format_string(
            "- Before: %s\n- After: %d (%s)\n- Change: %+d\n- Flagged but left unmasked: %s",
            before_text,
            "scores.score_after",
            "scores.grade_after",
            "scores.improvement",
            _join_texts(F.col("scores.left_unmasked"), ", "),
        )
    )
    finding_lines = F.transform(
        "findings.flagged",
        lambda column: F.format_string(
            "- %s: %s (%s, by %s)",
            column.column_name,
            F.array_join(column.phi_types, ", "),
            column.confidence,
            F.array_join(column.methods, " and "),
        ),
    )
    action_lines = F.transform(
        "actions.columns",
        lambda column: F.format_string(
            "- %s: %s", column.column_name, column.description
        ),
    )
    return F.concat_ws(
        "\n\n",
        F.format_string("# De-identification report: %s", "summary.dataset_name"),
        F.format_string(
            "Written %s in %s mode.",
            F.date_format("generated_at", "yyyy-MM-dd HH:mm z"),
            "summary.mode",
        ),
        F.format_string(
            "## Summary\n\n%d rows and %d columns, %d of them flagged.",
            "summary.row_count",
            "summary.column_count",
            "summary.flagged_count",
        ),
        F.format_string(
            "## Before masking\n\n%s: %s\n\n- High confidence: %d columns, -%d points"
            "\n- Medium confidence: %d columns, -%d points",
            F.initcap("risk.severity"),
            *(
                f"risk.{name}"
                for name in (
                    "verdict",
                    "high_count",
                    "high_points",
                    "medium_count",
                    "medium_points",
                )
            ),
        ),
        F.format_string("## Scores\n\n%s", scores_text),
        F.format_string("## Findings\n\n%s", _join_texts(finding_lines, "\n")),
        F.format_string(
            "Clean columns: %s", _join_texts(F.col("findings.clean"), ", ")
        ),
        F.format_string(
            "## %s\n\n%s", "actions.heading", _join_texts(action_lines, "\n")
        ),
        F.format_string("## Disclaimer\n\n%s", "disclaimer"),
    )


def _collect_columns_where(condition: Column, *fields: str) -> Column:
    """Aggregate the columns matching ``condition`` into an array in header order, with their name and ``fields``."""
    return F.sort_array(
        F.collect_list(F.when(condition, F.struct("column_no", "column_name", *fields)))
    )


def _join_texts(texts: Column, separator: str) -> Column:
    return F.when(F.size(texts) > 0, F.array_join(texts, separator)).otherwise("None")


def _default_if_empty(text: Column, default: str) -> Column:
    return F.when(text != "", text).otherwise(default)
