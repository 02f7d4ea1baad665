"""Version facts parsed from the version banner and product version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcheck.functions.columns import K
from fleetcheck.functions.reuse import per_input

# Architecture markers, checked in this order.
ARCHITECTURES = ["X86", "X64", "IA64"]


def _marker(banner: Column, template: str) -> Column:
    out = F.lit(None).cast("string")
    for arch in reversed(ARCHITECTURES):
        out = F.when(banner.contains(template.format(arch)), F.lit(arch)).otherwise(out)
    return out


def version_columns(instances: DataFrame) -> list[Column]:
    banner = F.col("version_banner")
    return [
        _marker(banner, "<{}>").alias("os_arch"),
        _marker(banner, "({})").alias("sql_arch"),
        F.expr("try_cast(substring_index(product_version, '.', 1) as int)").alias("major"),
        F.expr("try_cast(substring_index(product_version, '.', 2) as decimal(3,1))")
         .alias("major_minor"),
        F.trim(F.replace(F.substring_index(banner, " (", 1), F.lit("Microsoft "), F.lit("")))
         .alias("product_name"),
    ]


@per_input
def version_facts(instances: DataFrame) -> DataFrame:
    """Architecture, major version and product name per snapshot."""
    return instances.select(*K, *version_columns(instances))
