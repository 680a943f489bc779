"""Endpoint definition for the Redfish hardware inventory reported by a server's management controller."""

from rackledger.functions.payload import INT, LONG, TEXT, TEXT_MAP, Fields
from rackledger.sources.api_pages import Endpoint, Envelope


def _build_component_fields(id_key: str, fields: Fields) -> list[Fields]:
    return [
        {
            id_key: TEXT.named("component_id"),
            **fields,
            "Status": {"State": TEXT, "Health": TEXT},
        }
    ]


_MODEL_CAPACITY_FIELDS = {"Model": TEXT, "CapacityMiB": LONG.named("capacity_mib")}

SERVERS = Endpoint(
    "redfish/server",
    Envelope(marker="Chassis"),
    key=None,
    fields={
        "Chassis": {"SerialNumber": TEXT.named("serial"), "Model": TEXT},
        "System": {
            "HostName": TEXT,
            "PowerState": TEXT,
            "ProcessorSummary": {"Count": INT},
        },
        # Parsed as a map because the keys contain the processor index, e.g. CPU0Power and AvgCPU1Freq.
        "SystemUsage": TEXT_MAP,
        "Bios": {
            "WorkloadProfile": TEXT,
            "ProcHyperthreading": TEXT,
            "ProcVirtualization": TEXT,
            "PowerRegulator": TEXT,
            "Sriov": TEXT,
            "BootMode": TEXT,
        },
        "Firmware": _build_component_fields("Name", {"Version": TEXT}),
        "Processors": _build_component_fields(
            "Id", {"Model": TEXT, "TotalCores": LONG}
        ),
        "Memory": _build_component_fields("Id", _MODEL_CAPACITY_FIELDS),
        "Drives": _build_component_fields(
            "Id",
            {
                **_MODEL_CAPACITY_FIELDS,
                "PowerOnHours": LONG,
                "CurrentTemperatureCelsius": LONG.named("temperature"),
            },
        ),
        "PowerSupplies": _build_component_fields(
            "MemberId", {"Model": TEXT, "LastPowerOutputWatts": LONG.named("watts")}
        ),
        "EthernetInterfaces": _build_component_fields(
            "Id", {"Name": TEXT, "SpeedMbps": LONG}
        ),
        "Temperatures": _build_component_fields("Name", {"ReadingCelsius": LONG}),
        "Fans": _build_component_fields("Name", {"Reading": LONG}),
    },
)

ENDPOINTS = [SERVERS]
