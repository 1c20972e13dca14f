"""Access control that blocks analysts from reading the raw zone.

Spark SQL has no built-in roles: anyone who can read a file can query it. Permissions are therefore set on the
zone directories, where HDFS and POSIX file systems enforce them. On an object store, configure equivalent grants
for both directories in the store's access policy.
"""

from __future__ import annotations

from chartveil.sources import files
from chartveil.sources.zones import Warehouse

_OWNER_RWX_GROUP_RX = 0o750


def grant_analyst_access(warehouse: Warehouse, group: str | None = None) -> None:
    """Grant ``group`` read access to the analytics zone and restrict the raw zone to its owner.

    ``group`` defaults to the analytics directory's current group.
    """
    for zone in (warehouse.raw, warehouse.analytics):
        files.make_folder(warehouse.spark, zone.folder)
    files.set_permissions(
        warehouse.spark, warehouse.raw.folder, files.OWNER_ONLY_PERMISSIONS
    )
    files.set_permissions(
        warehouse.spark, warehouse.analytics.folder, _OWNER_RWX_GROUP_RX, group
    )
