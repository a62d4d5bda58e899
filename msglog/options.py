"""Reader options: names, defaults and validation.

Option keys are matched case-insensitively (Spark lower-cases data source
option keys before a reader sees them).  The password is accepted but never
echoed in offsets, logs, errors or result tables.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Mapping, Optional

# Option names and their defaults, as the broker connector defines them.
QUEUE_NAME = "rmq.queuename"
VHOST = "rmq.vhost"
USERNAME = "rmq.username"
PASSWORD = "rmq.password"
HOST = "rmq.host"
PORT = "rmq.port"
MAX_BATCH_SIZE = "rmq.maxbatchsize"
FETCH_SIZE = "rmq.fetchsize"
READ_TIMEOUT = "rmq.readtimeout"
OFFSET_CHECKPOINT_PATH = "rmq.offsetcheckpointpath"

DEFAULTS = {
    VHOST: "/",
    USERNAME: "guest",
    PASSWORD: "guest",
    HOST: "localhost",
    PORT: "5552",
    MAX_BATCH_SIZE: "1000",
    FETCH_SIZE: "2001",
    READ_TIMEOUT: "300",
}

# Options of our own: read an archive instead of a broker, an inclusive start
# offset, the number of read tasks per batch and the handling of timeouts and
# bodies that are not a data section.
PATH = "path"
STARTING_OFFSET = "startingoffset"
# The last offset of a batch read, inclusive.
ENDING_OFFSET = "endingoffset"
NUM_PARTITIONS = "numpartitions"
ON_TIMEOUT = "ontimeout"
ON_BAD_BODY = "onbadbody"
STREAMS = "streams"
# What a rerun does when messages of its planned batch have gone.
ON_CHANGED_RANGE = "onchangedrange"
# The last offset already read of each queue, as a JSON object.
RESUME_AFTER = "resumeafter"

ON_TIMEOUT_MODES = ("fail", "partial")
ON_BAD_BODY_MODES = ("fail", "null")
ON_CHANGED_MODES = ("fail", "continue")


class OptionError(ValueError):
    """An option is missing or cannot be parsed."""


def _lower_keys(options: Mapping[str, str]) -> dict:
    out = {}
    for key in sorted(options):
        low = key.lower()
        if low not in out:
            out[low] = options[key]
    return out


def _as_int(options: dict, key: str, label: str) -> Optional[int]:
    raw = options.get(key)
    if raw is None:
        raw = DEFAULTS.get(key)
    if raw is None:
        return None
    try:
        return int(str(raw).strip())
    except ValueError:
        raise OptionError(f"invalid {label}") from None


@dataclass(frozen=True)
class ReaderOptions:
    """Effective settings of one reader."""

    queue: Optional[str]
    host: str
    port: int
    vhost: str
    username: str
    max_batch_size: Optional[int]
    fetch_size: int
    read_timeout_s: int
    starting_offset: Optional[int]
    ending_offset: Optional[int]
    on_timeout: str
    on_bad_body: str
    on_changed_range: str
    path: Optional[str]
    num_partitions: Optional[int]
    position_path: Optional[str]
    streams: Optional[tuple]
    resume_after: Mapping[str, int]

    def __repr__(self) -> str:  # never show the password
        return f"ReaderOptions(queue={self.queue!r}, host={self.host!r}, port={self.port})"


def resolve(options: Mapping[str, str], require_queue: bool = True) -> tuple[ReaderOptions, str]:
    """Resolve raw options into effective settings; returns (settings, password).

    A missing queue name raises :class:`OptionError` naming ``rmq.queuename``.
    A batch cap of 0 or less means no cap.
    """
    opts = _lower_keys(options)
    streams = opts.get(STREAMS)
    queue = opts.get(QUEUE_NAME)
    if queue is None and require_queue and not streams:
        raise OptionError(f"missing {QUEUE_NAME}")
    port = _as_int(opts, PORT, PORT)
    cap = _as_int(opts, MAX_BATCH_SIZE, MAX_BATCH_SIZE)
    fetch = _as_int(opts, FETCH_SIZE, FETCH_SIZE)
    timeout = _as_int(opts, READ_TIMEOUT, READ_TIMEOUT)
    start = _as_int(opts, STARTING_OFFSET, "startingoffset")
    parts = _as_int(opts, NUM_PARTITIONS, NUM_PARTITIONS)
    on_timeout = str(opts.get(ON_TIMEOUT, "fail")).strip().lower()
    if on_timeout not in ON_TIMEOUT_MODES:
        on_timeout = "fail"
    on_bad_body = str(opts.get(ON_BAD_BODY, "fail")).strip().lower()
    if on_bad_body not in ON_BAD_BODY_MODES:
        raise OptionError(f"invalid {ON_BAD_BODY}: expected fail or null")
    on_changed = str(opts.get(ON_CHANGED_RANGE, "fail")).strip().lower()
    if on_changed not in ON_CHANGED_MODES:
        raise OptionError(f"invalid {ON_CHANGED_RANGE}: expected fail or continue")
    settings = ReaderOptions(
        queue=queue,
        host=opts.get(HOST, DEFAULTS[HOST]),
        port=port,
        vhost=opts.get(VHOST, DEFAULTS[VHOST]),
        username=opts.get(USERNAME, DEFAULTS[USERNAME]),
        max_batch_size=cap if cap is not None and cap > 0 else None,
        fetch_size=fetch,
        read_timeout_s=timeout,
        starting_offset=start,
        ending_offset=_as_int(opts, ENDING_OFFSET, ENDING_OFFSET),
        on_timeout=on_timeout,
        on_bad_body=on_bad_body,
        on_changed_range=on_changed,
        path=opts.get(PATH),
        num_partitions=parts,
        position_path=opts.get(OFFSET_CHECKPOINT_PATH),
        streams=tuple(json.loads(streams)) if streams else None,
        resume_after=json.loads(opts.get(RESUME_AFTER, "{}")),
    )
    return settings, opts.get(PASSWORD, DEFAULTS[PASSWORD])
