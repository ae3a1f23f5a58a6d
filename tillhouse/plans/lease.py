"""A lease-based lock that allows only one run at a time to write to a set of tables."""

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError

from tillhouse.storage import OwnedPath, SharedPath

log = logging.getLogger(__name__)

LEASE_SECONDS = 120


class Lease:
    """A write lock that expires unless it is renewed within ``seconds``."""

    def __init__(self, lease_file: OwnedPath, seconds: float):
        self._file = lease_file
        self._seconds = seconds
        self._valid_until = time.time() + seconds

    def require_valid(self) -> None:
        """Raise if the lease has expired, since another run may have acquired it."""
        if time.time() >= self._valid_until:
            raise RuntimeError(f"the lease {self._file.location} has lapsed")

    def renew_until(self, stop_event: threading.Event) -> None:
        while (
            not stop_event.wait(self._seconds / 4)
            and (now := time.time()) < self._valid_until
        ):
            try:
                self._file.touch()
                self._valid_until = now + self._seconds
            except Py4JJavaError:
                log.warning("could not renew %s", self._file.location, exc_info=True)


@contextmanager
def exclusive_run(
    folder: SharedPath, lease_seconds: float = LEASE_SECONDS
) -> Iterator[Lease | None]:
    """Acquire the lease in ``folder`` and release it on exit. Yield None if another run holds it.

    The lease is a numbered file that its holder touches as a heartbeat. A lease left by a killed
    run expires after ``lease_seconds`` and is superseded by the next numbered file, which only one
    contender can create.
    """
    lease_file = _try_acquire_lease(folder, lease_seconds)
    if lease_file is None:
        yield None
        return
    lease = Lease(lease_file, lease_seconds)
    stop_event = threading.Event()
    heartbeat = threading.Thread(
        target=lease.renew_until, args=[stop_event], daemon=True
    )
    heartbeat.start()
    try:
        yield lease
    finally:
        stop_event.set()
        heartbeat.join()
        lease_file.remove()


def _try_acquire_lease(folder: SharedPath, lease_seconds: float) -> OwnedPath | None:
    generation = max(map(int, folder.names()), default=0)
    renewed_at = (folder / str(generation)).modified_at()
    if renewed_at is not None and time.time() - renewed_at < lease_seconds:
        return None
    was_released = generation > 0 and renewed_at is None
    return OwnedPath.claim(folder / str(generation if was_released else generation + 1))
