"""Route files to transform jobs based on the domain in their object key."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    isnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from lakewarden.functions.keys import is_parquet, is_in_folder, parse_object_key
from lakewarden.lake import DEFAULT_ENV

ROUTES = {"insurance": "insurance-transform", "pharma": "pharma-transform"}


def route_files(files: DataFrame, routes: Mapping[str, str] = ROUTES) -> DataFrame:
    """Add the parsed object key columns and `job_name`, which is null for an unmapped domain."""
    job_by_domain = map_from_arrays(lit(list(routes)), lit(list(routes.values())))
    job_name = try_element_at(job_by_domain.cast("map<string,string>"), "domain")
    return files.withColumns(parse_object_key()).withColumn("job_name", job_name)


def start_error(deployed_jobs: Collection[str] | None) -> Column:
    """Return an error message if a routed file's job is not deployed, otherwise null.

    If `deployed_jobs` is None, all jobs are assumed to be deployed.
    """
    if deployed_jobs is None:
        return expr("string(NULL)")
    is_not_deployed = ~col("job_name").isin(list(deployed_jobs))
    return when(is_not_deployed, format_string("Job %s is not deployed", "job_name"))


def explain_routing(
    objects: DataFrame, env: str = DEFAULT_ENV, routes: Mapping[str, str] = ROUTES
) -> DataFrame:
    """Return each object's first matching skip reason, or the job it is routed to."""
    disposition = (
        when(~is_in_folder(env), "other_prefix")
        .when(~is_parquet(), "not_parquet")
        .when(isnull("job_name"), "unmapped_domain")
        .otherwise("routed")
    )
    return (
        route_files(objects, routes)
        .select(
            "object_key",
            "domain",
            "table_name",
            disposition.alias("disposition"),
            "job_name",
        )
        .withColumn("job_name", expr("if(disposition = 'routed', job_name, NULL)"))
    )
