"""Restore the warehouse from a published copy, for sites without the source data."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from depotlens.operators.tables import LAYOUTS
from depotlens.plans.warehouse.build import release
from depotlens.sinks import publish
from depotlens.sinks.manifests import MANIFEST, inspect_copy

log = logging.getLogger(__name__)


class RestoreResult(NamedTuple):
    """A copy's validation errors or, if there are none, the restored ``tables`` as stored."""

    faults: list[str]
    tables: dict[str, DataFrame]

    @property
    def accepted(self) -> bool:
        return not self.faults


def restore_snapshot(
    spark: SparkSession, copy_path: str, output: str, keep: int = 1
) -> RestoreResult:
    """Replace ``<output>/warehouse`` with the six tables of a published copy in any codec.

    ``copy_path`` is a folder containing the files published for one codec. The size and SHA-256 of
    every data file are first verified against the copy's manifest. If any file is missing or does
    not match, nothing is written. Otherwise exactly the published rows are written, without row
    validation, using the warehouse's schemas and key order.
    """
    codec, files, errors = inspect_copy(spark, str(copy_path), list(LAYOUTS))
    if not errors and codec not in publish.CODEC_FORMATS:
        errors = [f"{MANIFEST} names the unknown codec {codec}"]
    if errors:
        log.warning(
            "refused %s; %s is unchanged: %s", copy_path, output, "; ".join(errors)
        )
        return RestoreResult(errors, {})
    tables = {
        n: publish.read_copy(spark, files[n], codec, LAYOUTS[n].schema) for n in LAYOUTS
    }
    return RestoreResult([], release(tables, str(output), keep=keep))
