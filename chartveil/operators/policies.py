"""Policy-based masking: select an explicit allowlist of columns and apply the configured mask to each."""

from __future__ import annotations

import inspect
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.functions import masks
from chartveil.functions.text import normalize_text, quoted
from chartveil.functions.tokens import Tokenizer, shorten_token, token_sha256


@dataclass(frozen=True)
class PolicyEntry:
    """Masking rule for one output column, named after ``source`` unless ``output`` is set."""

    source: str
    mask: str = "copy"
    output: str | None = None
    options: Mapping[str, Any] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.output or self.source


def get_available_masks(
    tokenizer: Tokenizer = token_sha256,
) -> dict[str, Callable[..., Column]]:
    """Return the mask functions by name. A policy entry's ``options`` are passed to its mask as keyword arguments."""
    return {
        "copy": lambda value: value,
        "strip": normalize_text,
        "token": tokenizer,
        "short_token": lambda value: shorten_token(tokenizer(value)),
        "constant": masks.mask_constant,
        "redact": masks.redact,
        "keep_prefix": masks.mask_keep_prefix,
        "keep_suffix": masks.mask_keep_suffix,
        "initial": masks.name_initial,
        "ssn": masks.mask_ssn,
        "phone": masks.mask_phone,
        "zip_prefix": masks.zip_prefix,
        "year": masks.date_to_year,
        "month": masks.date_to_month,
        "year_from_text": masks.year_from_text,
    }


def apply_policy(
    df: DataFrame, policy: Sequence[PolicyEntry], tokenizer: Tokenizer = token_sha256
) -> DataFrame:
    """Apply ``policy`` to a batch or streaming DataFrame. Raise ``ValueError`` up front if the policy is invalid."""
    available_masks = get_available_masks(tokenizer)
    errors = _find_policy_errors(policy, df.columns, available_masks)
    if errors:
        raise ValueError("the policy cannot be applied: " + "; ".join(errors))
    return df.select(
        *(
            available_masks[entry.mask](
                F.col(quoted(entry.source)), **entry.options
            ).alias(entry.name)
            for entry in policy
        )
    )


def _find_policy_errors(
    policy: Sequence[PolicyEntry],
    columns: Sequence[str],
    available_masks: Mapping[str, Callable],
) -> list[str]:
    errors = [] if policy else ["it lists no column"]
    for entry in policy:
        if entry.source not in columns:
            errors.append(f"unknown column {entry.source!r}")
        if entry.mask not in available_masks:
            errors.append(f"unknown mask {entry.mask!r}")
            continue
        try:
            inspect.signature(available_masks[entry.mask]).bind(
                entry.source, **entry.options
            )
        except TypeError as error:
            errors.append(f"bad options for mask {entry.mask!r}: {error}")
    duplicates = (
        name
        for name, count in Counter(entry.name for entry in policy).items()
        if count > 1
    )
    return errors + [f"repeated output {name!r}" for name in duplicates]
