"""Schema definitions for the four source tables.

These are the single source of truth for loading, arrival validation, masking and schema drift
reports.
"""

from __future__ import annotations

from dataclasses import dataclass

# Sentinel default that resolves to the row's submission time.
NOW = "now"


@dataclass(frozen=True)
class Field:
    """A column definition: Spark type, maximum character length, nullability and default value."""

    name: str
    type: str = "string"
    length: int | None = None
    nullable: bool = True
    default: str | None = None

    @property
    def is_amount(self) -> bool:
        return self.type.startswith("decimal")


@dataclass(frozen=True)
class Table:
    """A source table definition. The first field is the primary key.

    An arriving file must have the ``required`` columns and at least ``min_rows`` rows to pass
    validation. The transform reads the ``needed`` columns and masks the PII columns listed in
    ``personal``. ``name_columns`` is the subset of those that contains people's names.
    """

    name: str
    domain: str
    fields: tuple[Field, ...]
    required: tuple[str, ...]
    needed: tuple[str, ...]
    personal: tuple[str, ...] = ()
    name_columns: tuple[str, ...] = ()
    min_rows: int = 1

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def qualified_name(self) -> str:
        return f"{self.domain}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def amounts(self) -> list[str]:
        return [field.name for field in self.fields if field.is_amount]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


CLAIMS = Table(
    name="claims",
    domain="insurance",
    fields=(
        Field("claim_id", length=20, nullable=False),
        Field("policy_number", length=20, nullable=False),
        Field("claimant_name", length=100, nullable=False),
        Field("ssn_last4", length=4, nullable=False),
        Field("claim_date", "date", nullable=False),
        Field("claim_type", length=50, nullable=False),
        Field("amount_claimed", "decimal(12,2)", nullable=False),
        Field("amount_approved", "decimal(12,2)"),
        Field("status", length=20, nullable=False),
        Field("adjuster_id", length=10),
        Field("incident_location", length=100),
        Field("medical_expenses", "decimal(12,2)", default="0"),
        Field("created_at", "timestamp_ntz", default=NOW),
        Field("updated_at", "timestamp_ntz", default=NOW),
    ),
    required=(
        "claim_id",
        "policy_number",
        "claimant_name",
        "claim_date",
        "claim_type",
        "amount_claimed",
        "status",
    ),
    needed=(
        "claimant_name",
        "ssn_last4",
        "claim_date",
        "amount_claimed",
        "medical_expenses",
    ),
    personal=("claimant_name", "ssn_last4"),
    name_columns=("claimant_name",),
)

POLICIES = Table(
    name="policies",
    domain="insurance",
    fields=(
        Field("policy_number", length=20, nullable=False),
        Field("policy_holder", length=100, nullable=False),
        Field("policy_type", length=50, nullable=False),
        Field("start_date", "date", nullable=False),
        Field("end_date", "date", nullable=False),
        Field("premium_amount", "decimal(10,2)", nullable=False),
        Field("coverage_limit", "decimal(12,2)", nullable=False),
        Field("status", length=20, nullable=False),
        Field("created_at", "timestamp_ntz", default=NOW),
    ),
    required=(
        "policy_number",
        "policy_holder",
        "policy_type",
        "start_date",
        "end_date",
        "premium_amount",
        "status",
    ),
    needed=(
        "policy_holder",
        "start_date",
        "end_date",
        "premium_amount",
        "coverage_limit",
    ),
    personal=("policy_holder",),
    name_columns=("policy_holder",),
)

ADVERSE_EVENTS = Table(
    name="adverse_events",
    domain="pharma",
    fields=(
        Field("event_id", length=20, nullable=False),
        Field("report_date", "date", nullable=False),
        Field("drug_name", length=100, nullable=False),
        Field("ndc_code", length=20),
        Field("patient_age_group", length=10),
        Field("patient_gender", length=1),
        Field("adverse_event_type", length=50),
        Field("severity", length=20, nullable=False),
        Field("outcome", length=30),
        Field("reporter_type", length=30),
        Field("country", length=5, default="US"),
        Field("narrative"),
        Field("created_at", "timestamp_ntz", default=NOW),
    ),
    required=("event_id", "report_date", "drug_name", "severity", "outcome", "country"),
    needed=("report_date", "severity", "outcome"),
)

DRUGS = Table(
    name="drugs",
    domain="pharma",
    fields=(
        Field("ndc_code", length=20, nullable=False),
        Field("drug_name", length=100, nullable=False),
        Field("manufacturer", length=100),
        Field("drug_class", length=50),
        Field("approval_date", "date"),
        Field("status", length=20, default="active"),
        Field("created_at", "timestamp_ntz", default=NOW),
    ),
    required=("ndc_code", "drug_name", "manufacturer", "drug_class"),
    needed=("drug_name", "drug_class"),
)

# Listed in extraction order.
TABLES = {table.name: table for table in (CLAIMS, POLICIES, ADVERSE_EVENTS, DRUGS)}
