"""Code constants used by the jobs.

The message-to-location mapping and the transactions that require a reply are reference data,
loaded from the code lists (see ``Tables.codes``).
"""

JOB_USER_ID = -1
LIST_PRICE_KIND = "Q01"


class Location:
    """Workflow status codes for a claim."""

    NEW = "005"
    TO_NOTIFY = "011"
    TO_NOTIFY_AGAIN = "012"
    AWAITING_REPLY = "020"
    PAYABLE = "041"
    PAYMENT_REQUESTED = "050"
    SETTLED_IN_HUB = "083"
    SETTLED_OUTSIDE = "087"
    SUSPENDED = "190"
    HELD = "301"


class Message:
    """Reason codes for claim status transitions."""

    READY_FOR_NOTICE = "001"
    MANUFACTURER_UNKNOWN = "021"
    PRICE_UNRESOLVED = "022"
    PAYEE_UNKNOWN = "023"
    REPLY_AWAITED = "051"
    NO_REPLY_NEEDED = "052"
    PAYABLE = "110"
    PAYMENT_HELD = "155"
    PAYMENT_REQUESTED = "201"
    CLOSED_IN_HUB = "301"
    CLOSED_OUTSIDE = "310"


class Transaction:
    """Transaction codes for records in a manufacturer's file."""

    REPEATED_NOTICE = "090"
    NOTHING_TO_REPORT = "099"
    RESULT = "200"


class FileType:
    """File type codes used in the file log."""

    REPLY = "003"
    NOTICE = "004"
    RESULT = "005"
    BANK = "006"
    PAYMENT = "008"
