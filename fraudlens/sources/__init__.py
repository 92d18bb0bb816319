"""Readers and writers: raw inputs with declared schemas, staging, and sinks."""

from fraudlens.sources.readers import (
    read_cardholders,
    read_cities,
    read_city_pairs,
    read_dispositions,
    read_payments,
)
from fraudlens.sources.staging import StagedPayments, stage_cardholders, stage_payments
from fraudlens.sources.sinks import (
    export_dispositions,
    export_tables,
    write_clustered_payments,
)

__all__ = [
    "StagedPayments",
    "export_dispositions",
    "export_tables",
    "read_cardholders",
    "read_cities",
    "read_city_pairs",
    "read_dispositions",
    "read_payments",
    "stage_cardholders",
    "stage_payments",
    "write_clustered_payments",
]
