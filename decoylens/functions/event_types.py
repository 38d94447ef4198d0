"""Case-sensitive predicates on ``eventid``. A null id never matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event ids and id prefixes as the sensors log them.
SESSION_CONNECT = "cowrie.session.connect"
SESSION_CLOSED = "cowrie.session.closed"
FILE_UPLOAD = "cowrie.session.file_upload"
CLIENT_PREFIX = "cowrie.client"
LOGIN_PREFIX = "cowrie.login"
LOGIN_FAILED = "cowrie.login.failed"
LOGIN_SUCCESS = "cowrie.login.success"
COMMAND_INPUT = "cowrie.command.input"
COMMAND_FAILED = "cowrie.command.failed"
RELAY_PREFIX = "cowrie.direct-tcpip"
RELAY_REQUEST = "cowrie.direct-tcpip.request"


def is_event_type(eventid: str) -> Column:
    """Match events with exactly this id."""
    return F.col("eventid") == eventid


def has_event_prefix(prefix: str) -> Column:
    """Match events whose id starts with ``prefix``."""
    return F.col("eventid").startswith(prefix)


def is_login() -> Column:
    """Match login attempts, failed or successful."""
    return has_event_prefix(LOGIN_PREFIX)


def is_login_success() -> Column:
    """Match successful logins."""
    return is_event_type(LOGIN_SUCCESS)


def is_command() -> Column:
    """Match commands entered in the emulated shell."""
    return is_event_type(COMMAND_INPUT)


def is_relay() -> Column:
    """Match any event from an attempt to use the sensor as a proxy."""
    return has_event_prefix(RELAY_PREFIX)
