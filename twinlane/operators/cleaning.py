"""Cleaning steps shared by both lanes. Every step is a projection, so it also works on streaming DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from twinlane.functions.times import coalesce_to_epoch
from twinlane.record import PLACEHOLDERS, SERVING_COLUMNS, SERVING_KEY, TEXT_FIELDS


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for ``clean``. ``types`` and ``columns`` refer to column names after renaming."""

    placeholders: Sequence[str]
    text_columns: Sequence[str]
    renames: Mapping[str, str]
    types: Mapping[str, str]
    columns: Sequence[str]


POST_CLEANING_RULES = CleaningRules(
    placeholders=PLACEHOLDERS,
    text_columns=TEXT_FIELDS,
    renames={"index": SERVING_KEY},
    types={SERVING_KEY: "int", "downloaded": "int"},
    columns=SERVING_COLUMNS,
)


def null_placeholders(
    rows: DataFrame,
    placeholders: Sequence[str] = PLACEHOLDERS,
    subset: Sequence[str] | None = None,
) -> DataFrame:
    """Replace exact placeholder matches with null in ``subset``, or in all string columns by default."""
    return rows.replace(
        list(placeholders), None, None if subset is None else list(subset)
    )


def rename_columns(rows: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns, ignoring missing ones so that cleaning stays idempotent."""
    return rows.withColumnsRenamed(dict(renames))


def cast_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns. Invalid or out-of-range values become null, as an overflowed key would overwrite another post."""
    return rows.withColumns(
        {name: col(name).try_cast(data_type) for name, data_type in types.items()}
    )


def conform(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by ``columns`` in table order."""
    return rows.select(*keep, *columns)


def clean(
    rows: DataFrame,
    rules: CleaningRules = POST_CLEANING_RULES,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Replace placeholders with null, then rename, cast and select columns. Idempotent and drops no rows."""
    return (
        rows.transform(null_placeholders, rules.placeholders, rules.text_columns)
        .transform(rename_columns, rules.renames)
        .transform(cast_columns, rules.types)
        .transform(conform, rules.columns, keep)
    )


def fill_null_timestamps(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill null "last run" timestamps with the epoch."""
    return rows.withColumns({name: coalesce_to_epoch(name) for name in columns})
