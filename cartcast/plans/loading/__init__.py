"""Jobs that load raw files into typed tables and quarantine invalid data."""

from cartcast.plans.loading.entities import load_customers, load_products
from cartcast.plans.loading.link_lists import load_link_lists
from cartcast.plans.loading.purchase_files import ingest_purchase_files

__all__ = [
    "ingest_purchase_files",
    "load_customers",
    "load_link_lists",
    "load_products",
]
