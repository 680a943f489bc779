"""Endpoint definitions for the service desk (ITSM) API."""

from rackledger.functions.payload import BOOLEAN, INT, JSON_ARRAY, LONG, TEXT, TIME
from rackledger.sources.api_pages import Endpoint, Envelope

_ODATA_ENVELOPE = Envelope("value")

_TICKET_FIELDS = {
    "State": INT,
    "StateText": TEXT,
    "StatusId": INT,
    "StatusName": TEXT,
    "PriorityId": INT,
    "PriorityName": TEXT,
    "CategoryName": TEXT,
    "OrgUsersName": TEXT.named("user_name"),
    "AgentId": LONG,
    "AgentFullName": TEXT,
    "AgentGroupId": LONG,
    "AgentGroupName": TEXT,
    "OrgUserSupportAccountId": LONG.named("support_account_id"),
    "OrgUserSupportAccountName": TEXT.named("support_account_name"),
    "CompanyName": TEXT,
    "CodePrefix": TEXT,
    "SlaPolicyName": TEXT,
    "TargetResolutionDate": TIME,
    "IsActive": BOOLEAN,
    "IsDeleted": BOOLEAN,
    "OriginFromName": TEXT,
    "Ticket_OriginFrom": {"TicketOriginFromName": TEXT.named("name")},
    "AttachmentFiles": JSON_ARRAY.named("attachments"),
}

INCIDENTS = Endpoint(
    "itsm/incidents",
    _ODATA_ENVELOPE,
    key="TicketId",
    fields={
        "TicketId": LONG,
        "TicketSubject": TEXT.named("subject"),
        "TicketDescriptionTextFormat": TEXT.named("description"),
        "OrgUserId": LONG.named("user_id"),
        "CreatedDate": TIME.named("created"),
        "LastUpdatedDate": TIME.named("last_updated"),
        "ClosedAndDoneDate": TIME.named("closed"),
        "TimesReopen": INT.named("times_reopened"),
        "CategoryId": LONG,
        "IsMerged": BOOLEAN,
        "Guid": TEXT,
        "CustomFieldsJson": TEXT,
        **_TICKET_FIELDS,
    },
)
REQUESTS = Endpoint(
    "itsm/requests",
    _ODATA_ENVELOPE,
    key="ServiceRequestId",
    fields={
        "ServiceRequestId": LONG.named("ticket_id"),
        "Subject": TEXT,
        "ServiceRequestName": TEXT,
        "RequesterId": LONG.named("user_id"),
        "RequesterUserFullName": TEXT.named("requester_name"),
        "ServiceCategoryName": TEXT,
        "ServiceItemNames": TEXT,
        "RequestDate": TIME.named("requested"),
        "TargetResponseDate": TIME,
        "Tags": TEXT,
        "DeletedDate": TIME.named("deleted"),
        **_TICKET_FIELDS,
    },
)
USERS = Endpoint(
    "itsm/users",
    _ODATA_ENVELOPE,
    key="UserId",
    fields={
        "UserId": LONG,
        "Email": TEXT,
        "FullName": TEXT,
        "JobTitle": TEXT,
        "IsEnabled": BOOLEAN,
        "SoftDeleted": BOOLEAN,
    },
)

ENDPOINTS = [INCIDENTS, REQUESTS, USERS]
