"""Endpoint definitions for utilization data from the hardware management consoles (HMC) of partitioned servers.

Each record is a sample. Payload keys are not converted to snake case, because they appear as values in measurements.
"""

from rackledger.functions.payload import DOUBLE, INT, TEXT, TEXT_MAP, TIME, Fields, Leaf
from rackledger.sources.api_pages import Endpoint, Envelope

# Metrics arrive as [average] or [average, minimum, maximum]; only the average is used.
METRIC = Leaf(DOUBLE.sql("get($raw, 0)"), raw_type="array<string>")


def _build_metric_fields(*names: str) -> Fields:
    return dict.fromkeys(names, METRIC)


def _build_endpoint(
    name: str, root_key: str, entity_name_col: str, fields: Fields
) -> Endpoint:
    sample_info_fields = {
        "timeStamp": TIME,
        "status": INT,
        "errorInfo": [{"errId": TEXT, "errMsg": TEXT, "reportedBy": TEXT}],
    }
    return Endpoint(
        name,
        Envelope(f"{root_key}.utilSamples", header_path=f"{root_key}.utilInfo"),
        key=None,
        fields={"sampleInfo": sample_info_fields, **fields},
        header={"name": TEXT.named(entity_name_col), "mtms": TEXT},
        naming=str,
    )


_ADAPTER_FIELDS = {
    "id": TEXT,
    "physicalLocation": TEXT,
    **_build_metric_fields("transmittedBytes"),
}
_NETWORK_ADAPTER_FIELDS = {
    **_ADAPTER_FIELDS,
    **_build_metric_fields("receivedBytes", "sentBytes"),
}
_STORAGE_ADAPTER_FIELDS = {
    **_ADAPTER_FIELDS,
    **_build_metric_fields("readBytes", "writeBytes"),
}
_PARTITION_FIELDS = {"id": INT, "name": TEXT, "state": TEXT}

VIOS_FIELDS = {
    **_PARTITION_FIELDS,
    "memory": _build_metric_fields("assignedMem", "utilizedMem"),
    "processor": _build_metric_fields("entitledProcUnits", "utilizedProcUnits"),
    "network": {
        "genericAdapters": [_NETWORK_ADAPTER_FIELDS],
        "sharedAdapters": [{**_NETWORK_ADAPTER_FIELDS, "bridgedAdapters": [TEXT]}],
        "virtualEthernetAdapters": [_NETWORK_ADAPTER_FIELDS],
        "sriovLogicalPorts": [_NETWORK_ADAPTER_FIELDS],
    },
    "storage": {
        "genericVirtualAdapters": [_STORAGE_ADAPTER_FIELDS],
        "genericPhysicalAdapters": [_STORAGE_ADAPTER_FIELDS],
        "fiberChannelAdapters": [_STORAGE_ADAPTER_FIELDS],
        "sharedStoragePools": [_STORAGE_ADAPTER_FIELDS],
    },
}
LPAR_FIELDS = {
    **_PARTITION_FIELDS,
    "memory": _build_metric_fields("logicalMem"),
    "processor": {
        "mode": TEXT,
        **_build_metric_fields(
            "entitledProcUnits",
            "utilizedProcUnits",
            "utilizedCappedProcUnits",
            "utilizedUncappedProcUnits",
        ),
    },
    "network": {
        "virtualEthernetAdapters": [_NETWORK_ADAPTER_FIELDS],
        "sriovLogicalPorts": [_NETWORK_ADAPTER_FIELDS],
    },
    "storage": {
        "genericVirtualAdapters": [_STORAGE_ADAPTER_FIELDS],
        "virtualFiberChannelAdapters": [
            {**_STORAGE_ADAPTER_FIELDS, "wwpn": TEXT, "wwpn2": TEXT}
        ],
    },
}

SERVERS = _build_endpoint(
    "hmc/server",
    "systemUtil",
    "server_name",
    {
        "systemFirmwareUtil": _build_metric_fields("utilizedProcUnits", "assignedMem"),
        "serverUtil": {
            "processor": _build_metric_fields(
                "totalProcUnits",
                "utilizedProcUnits",
                "availableProcUnits",
                "configurableProcUnits",
            ),
            "memory": _build_metric_fields("totalMem", "availableMem"),
            "sharedProcessorPool": [
                {"id": INT, "name": TEXT, **_build_metric_fields("utilizedProcUnits")}
            ],
        },
        "viosUtil": [VIOS_FIELDS],
    },
)
LPARS = _build_endpoint(
    "hmc/lpar", "systemUtil", "server_name", {"lparsUtil": [LPAR_FIELDS]}
)

_SENSOR_FIELDS = [_build_metric_fields("temperatureReading")]
ENERGY = _build_endpoint(
    "hmc/energy",
    "systemUtil",
    "server_name",
    {
        "energyUtil": {
            "powerUtil": _build_metric_fields("powerReading"),
            "thermalUtil": {
                "baseboardTemperatures": _SENSOR_FIELDS,
                "cpuTemperatures": _SENSOR_FIELDS,
                "inletTemperatures": _SENSOR_FIELDS,
            },
        }
    },
)
STORAGE_POOLS = _build_endpoint(
    "hmc/ssp",
    "sspUtil",
    "pool_name",
    {
        "poolUtil": {
            **_build_metric_fields(
                "size", "free", "readBytes", "writeBytes", "readServiceTime"
            ),
            "nodeUtil": [
                {"name": TEXT, **_build_metric_fields("readBytes", "writeBytes")}
            ],
        }
    },
)

# Dynamic variants of the server and LPAR schemas. Each measured object is a map of all keys the console returns.
_DYNAMIC_PARTITION_FIELDS = {
    **_PARTITION_FIELDS,
    "memory": TEXT_MAP,
    "processor": TEXT_MAP,
    **{
        category: {
            "clientLpars": [TEXT],
            **{
                adapter_type: [TEXT_MAP]
                for adapter_type in VIOS_FIELDS[category] | LPAR_FIELDS[category]
            },
        }
        for category in ("network", "storage")
    },
}
_PORT_FIELDS = [{"physicalPorts": [TEXT_MAP]}]
DYNAMIC_SERVERS = _build_endpoint(
    "hmc/server",
    "systemUtil",
    "server_name",
    {
        "systemFirmwareUtil": TEXT_MAP,
        "serverUtil": {
            "processor": TEXT_MAP,
            "memory": TEXT_MAP,
            "physicalProcessorPool": TEXT_MAP,
            "sharedProcessorPool": [TEXT_MAP],
            "sharedMemoryPool": [TEXT_MAP],
            "network": {"sriovAdapters": _PORT_FIELDS, "HEAdapters": _PORT_FIELDS},
        },
        "viosUtil": [_DYNAMIC_PARTITION_FIELDS],
    },
)
DYNAMIC_LPARS = _build_endpoint(
    "hmc/lpar", "systemUtil", "server_name", {"lparsUtil": [_DYNAMIC_PARTITION_FIELDS]}
)

ENDPOINTS = [SERVERS, LPARS, ENERGY, STORAGE_POOLS]
