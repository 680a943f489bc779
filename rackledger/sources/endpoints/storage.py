"""Endpoint definitions for fabric switches, block storage arrays and object stores."""

from rackledger.functions.payload import BOOLEAN, DOUBLE, INT, LONG, TEXT
from rackledger.sources.api_pages import Endpoint, Envelope

SWITCHES = Endpoint(
    "san/switch",
    Envelope("Response.fibrechannel-switch", lone_object=True),
    key=None,
    fields={"user-friendly-name": TEXT},
)
SWITCH_PORTS = Endpoint(
    "san/ports",
    Envelope("Response.fibrechannel", lone_object=True),
    key="name",
    fields={
        "name": TEXT.named("port_name"),
        "default-index": INT.named("port_index"),
        "operational-status": INT,
        "speed": LONG,
        "is-enabled-state": BOOLEAN,
        "neighbor": {"wwn": [TEXT]},
    },
)
FABRIC_DEVICES = Endpoint(
    "san/name_server",
    Envelope("Response.fibrechannel-name-server", lone_object=True),
    key="port-name",
    fields={
        "port-name": TEXT.named("device_wwpn"),
        "node-name": TEXT.named("device_wwnn"),
        "port-index": INT,
        "port-id": TEXT,
    },
)

_LIST_ENVELOPE = Envelope()
_OBJECT_FIELDS = {"id": TEXT.named("object_id"), "name": TEXT, "status": TEXT}
_DISK_FIELDS = {
    **_OBJECT_FIELDS,
    "capacity": TEXT,
    "mdisk_grp_name": TEXT.named("pool_name"),
}
_STATISTIC_FIELDS = {"stat_name": TEXT, "stat_current": DOUBLE}

POOLS = Endpoint(
    "block/lsmdiskgrp",
    _LIST_ENVELOPE,
    key="id",
    fields={
        **_OBJECT_FIELDS,
        "capacity": TEXT,
        "tiers": [{"tier": TEXT, "tier_capacity": TEXT}],
    },
)
BLOCK_HOSTS = Endpoint(
    "block/lshost",
    _LIST_ENVELOPE,
    key="id",
    fields={**_OBJECT_FIELDS, "nodes": [{"WWPN": TEXT, "state": TEXT}]},
)
VOLUMES = Endpoint("block/lsvdisk", _LIST_ENVELOPE, key="id", fields=_DISK_FIELDS)
MANAGED_DISKS = Endpoint("block/lsmdisk", _LIST_ENVELOPE, key="id", fields=_DISK_FIELDS)
ARRAY_PORTS = Endpoint(
    "block/lsportfc",
    _LIST_ENVELOPE,
    key="id",
    fields={**_OBJECT_FIELDS, "port_speed": TEXT},
)
HOST_MAPS = Endpoint(
    "block/lshostvdiskmap",
    _LIST_ENVELOPE,
    key=None,
    fields={"name": TEXT.named("host_name"), "vdisk_name": TEXT},
)
SYSTEM_STATS = Endpoint(
    "block/lssystemstats", _LIST_ENVELOPE, key=None, fields=_STATISTIC_FIELDS
)
NODE_STATS = Endpoint(
    "block/lsnodestats",
    _LIST_ENVELOPE,
    key=None,
    fields={"node_id": TEXT.named("unit_id"), "node_name": TEXT, **_STATISTIC_FIELDS},
)
ENCLOSURE_STATS = Endpoint(
    "block/lsenclosurestats",
    _LIST_ENVELOPE,
    key=None,
    fields={"enclosure_id": TEXT.named("unit_id"), **_STATISTIC_FIELDS},
)

_SIZE_FIELDS = {
    "usableSize": LONG.named("usable_size_bytes"),
    "usedLogicalSizeFromStorage": LONG.named("used_logical_size_bytes"),
}
VAULTS = Endpoint(
    "s3/vaults",
    Envelope("responseData.vaults"),
    key="id",
    fields={
        "id": LONG.named("vault_id"),
        "name": TEXT.named("vault_name"),
        "hardQuota": LONG.named("hard_quota_bytes"),
        **_SIZE_FIELDS,
        "storagePools": [
            {
                "storagePool": {
                    "id": LONG.named("pool_id"),
                    "name": TEXT.named("pool_name"),
                    **_SIZE_FIELDS,
                }
            }
        ],
    },
)

ENDPOINTS = [
    SWITCHES,
    SWITCH_PORTS,
    FABRIC_DEVICES,
    POOLS,
    BLOCK_HOSTS,
    VOLUMES,
    MANAGED_DISKS,
    ARRAY_PORTS,
    HOST_MAPS,
    SYSTEM_STATS,
    NODE_STATS,
    ENCLOSURE_STATS,
    VAULTS,
]
