"""Endpoint definitions for the NetBackup and Veeam APIs."""

from rackledger.functions.payload import BOOLEAN, DOUBLE, INT, LONG, TEXT, TIME
from rackledger.sources.api_pages import Endpoint, Envelope

_DATA_ENVELOPE = Envelope("data")
_ID_FIELDS = {"id": TEXT.named("object_id")}

# Job attributes returned by the NetBackup API, grouped by data type.
_JOB_ATTRIBUTES = {
    TEXT: """
        jobId parentJobId activeProcessId jobType jobSubType policyType scheduleType scheduleName clientName jobOwner
        jobGroup backupId destinationStorageUnitName destinationMediaServerName dataMovement state transportType
        sessionId jobPath elapsedTime activeElapsedTime dteMode workloadDisplayName offHostType profileName""",
    INT: """
        streamNumber copyNumber priority compression currentOperation numberOfTapeToEject submissionType
        auditDomainType childCount retentionLevel try jobQueueReason status""",
    LONG: "numberOfFiles estimatedFiles kilobytesTransferred kilobytesToTransfer kilobytesDataTransferred",
    DOUBLE: "transferRate percentComplete dedupRatio dedupSpaceRatio compressionSpaceRatio",
    TIME: "startTime endTime activeTryStartTime lastUpdateTime",
}
# Boolean flags encoded as numbers; any non-zero value is true.
JOB_FLAGS = ("restartable", "suspendable", "resumable", "frozenImage", "cancellable")

JOBS = Endpoint(
    "netbackup/jobs",
    _DATA_ENVELOPE,
    key="id",
    fields={
        **_ID_FIELDS,
        "attributes": {
            "policyName": TEXT.named("name"),
            **{
                key: field_type
                for field_type, keys in _JOB_ATTRIBUTES.items()
                for key in keys.split()
            },
            **dict.fromkeys(JOB_FLAGS, DOUBLE),
        },
    },
)
DISK_POOLS = Endpoint(
    "netbackup/disk_pools",
    _DATA_ENVELOPE,
    key="id",
    fields={
        **_ID_FIELDS,
        "attributes": {
            "name": TEXT,
            "diskPoolState": TEXT.named("state"),
            "usedCapacityBytes": LONG,
            "readOnly": BOOLEAN,
            "diskVolumes": [{"name": TEXT, "freeSizeBytes": LONG}],
        },
    },
)

_ID_NAME_FIELDS = {**_ID_FIELDS, "name": TEXT}

SESSIONS = Endpoint(
    "veeam/sessions",
    _DATA_ENVELOPE,
    key="id",
    fields={
        **_ID_NAME_FIELDS,
        "jobId": TEXT,
        "sessionType": TEXT,
        "creationTime": TIME,
        "endTime": TIME,
        "result": {"result": TEXT, "message": TEXT, "isCanceled": BOOLEAN},
    },
)
JOB_STATES = Endpoint(
    "veeam/jobs_states",
    _DATA_ENVELOPE,
    key="id",
    fields={**_ID_NAME_FIELDS, "lastResult": TEXT, "lastRun": TIME, "nextRun": TIME},
)
REPOSITORIES = Endpoint(
    "veeam/repositories_states",
    _DATA_ENVELOPE,
    key="id",
    fields={**_ID_NAME_FIELDS, "capacityGB": DOUBLE, "freeGB": DOUBLE},
)
PROXIES = Endpoint(
    "veeam/proxies",
    _DATA_ENVELOPE,
    key="id",
    fields={**_ID_NAME_FIELDS, "server": {"hostId": TEXT, "maxTaskCount": INT}},
)

ENDPOINTS = [JOBS, DISK_POOLS, SESSIONS, JOB_STATES, REPOSITORIES, PROXIES]
