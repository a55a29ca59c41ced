"""Entry points that run the data quality, zone and privacy checks on a directory of tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lakewarden.governance import privacy, quality, release, zones
from lakewarden.lake import DEFAULT_ENV, Run
from lakewarden.operators.masking import mask_columns
from lakewarden.schemas import CLAIMS, POLICIES, TABLES
from lakewarden.session import LIGHT_WORK_BYTES, repartition_small_scan
from lakewarden.sources.storage import create_scratch_lake
from lakewarden.sources.tables import read_source_tables, read_table, read_tables

# For demonstration only. In production, pass a secret salt to `mask_columns`.
EXAMPLE_SALT = "example-salt"
SALTED_MASK_LENGTH = 32


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and lengths for every source table column."""
    tables = read_source_tables(spark, data_dir)
    profiles = (
        quality.profile_columns(
            repartition_small_scan(df, LIGHT_WORK_BYTES), TABLES[name]
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced policy numbers and drug codes that are missing from their parent tables."""
    tables = read_source_tables(spark, data_dir)
    orphans = (
        quality.find_orphan_keys(
            tables[child], tables[parent], TABLES[parent].key
        ).selectExpr(f"'{child}' AS table_name", "*")
        for child, parent in (("claims", "policies"), ("adverse_events", "drugs"))
    )
    return reduce(DataFrame.unionByName, orphans)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which policies, adjusters and drugs account for at least 1% of their table's rows."""
    claims, events = read_tables(spark, data_dir, "claims", "adverse_events")
    frequent_claim_keys = quality.find_frequent_values(
        claims, ["policy_number", "adjuster_id"]
    )
    return frequent_claim_keys.unionByName(
        quality.find_frequent_values(events, ["drug_name"])
    )


def zone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every object in the development environment with its size."""
    return zones.inventory(read_table(spark, data_dir, "raw_objects"), DEFAULT_ENV)


def raw_zone_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw zone volume and validation failures per environment and table."""
    return zones.summarize_zone_health(read_table(spark, data_dir, "raw_objects"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how and when stored files drifted from the declared schemas."""
    return zones.detect_schema_drift(read_table(spark, data_dir, "raw_objects"))


def reconcile_audit_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile successful extracts in the audit log with the files in the raw zone."""
    return zones.reconcile_extracts(
        *read_tables(spark, data_dir, "audit_runs", "raw_objects")
    )


def tag_compliance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw objects whose compliance tags are missing or inconsistent with their object key."""
    return zones.find_tag_violations(read_table(spark, data_dir, "raw_objects"))


def mask_columns_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask claimant and policyholder PII with longer, salted hashes that still join across tables."""
    claims, policies = (
        mask_columns(
            read_table(spark, data_dir, table.name),
            table.personal,
            EXAMPLE_SALT,
            SALTED_MASK_LENGTH,
        )
        for table in (CLAIMS, POLICIES)
    )
    return (
        claims.selectExpr("'claims'", "claim_id", "claimant_name", "ssn_last4")
        .union(
            policies.selectExpr("'policies'", "policy_number", "policy_holder", "NULL")
        )
        .toDF("table_name", "record_key", "name_mask", "ssn_mask")
    )


def unmasked_name_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file columns that would leak a known person's unmasked name into the processed zone."""
    objects, claims, policies = read_tables(
        spark, data_dir, "raw_objects", "claims", "policies"
    )
    names = claims.select("claimant_name").union(policies.select("policy_holder"))
    return privacy.find_unmasked_names(objects, names)


def mask_collision_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collisions between PII values at mask lengths of 4, 6, 8 and 12 digits."""
    tables = read_source_tables(spark, data_dir)
    return privacy.find_mask_collisions(
        {column: df for name, df in tables.items() for column in TABLES[name].personal}
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each adverse event whose quasi-identifiers are shared by fewer than five reports."""
    return privacy.assess_reidentification_risk(
        read_table(spark, data_dir, "adverse_events")
    )


def release_adverse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish adverse events generalized to k-anonymity (k=5) and return the released reports."""
    events = read_table(spark, data_dir, "adverse_events")
    return release.release_events(events, create_scratch_lake(spark), Run())
