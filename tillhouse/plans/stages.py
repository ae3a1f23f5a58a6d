"""Run pipeline stages sequentially, with retries and checkpoints."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from tillhouse.quality.rules import ValidationError
from tillhouse.storage import SharedPath

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """An idempotent pipeline step that returns its row count."""

    name: str
    run: Callable[[], int]


@dataclass(frozen=True)
class StageResult:
    """A stage's result, with status ``succeeded``, ``failed``, ``done_earlier`` or ``not_run``."""

    stage: str
    status: str
    rows: int | None = None
    attempts: int = 0
    error: str | None = None


@dataclass(frozen=True)
class RunPolicy:
    """The retry count and delay for failed stages, and a callback for each stage result."""

    retries: int = 1
    retry_delay_seconds: float = 0
    notify: Callable[[StageResult], None] | None = None


class RunFailed(RuntimeError):
    """Raised when a stage fails permanently. ``outcomes`` holds the results of all stages."""

    def __init__(self, outcomes: Sequence[StageResult]):
        self.outcomes = list(outcomes)
        failed = next(outcome for outcome in outcomes if outcome.status == "failed")
        super().__init__(f"stage {failed.stage} failed: {failed.error}")


def run_stages(
    stages: Sequence[Stage],
    policy: RunPolicy = RunPolicy(),
    checkpoint_dir: SharedPath | None = None,
    stop_after: str | None = None,
) -> list[StageResult]:
    """Run all stages, or those through ``stop_after``; raise :class:`RunFailed` on failure.

    Completed stages are recorded in ``checkpoint_dir`` and skipped by later runs that reuse it.
    """
    if stop_after not in (None, *(stage.name for stage in stages)):
        raise ValueError(f"there is no stage called {stop_after}")
    outcomes, error = [], None
    for stage in stages:
        checkpoint = checkpoint_dir / f"{stage.name}.json" if checkpoint_dir else None
        if checkpoint and checkpoint.exists():
            outcome = StageResult(
                stage.name, "done_earlier", checkpoint.read_json()["rows"]
            )
        else:
            outcome, error = _run_with_retries(stage, policy)
            if checkpoint and not error:
                checkpoint.write_json({"rows": outcome.rows})
        outcomes.append(outcome)
        log.info("%s", outcome)
        if policy.notify:
            policy.notify(outcome)
        if error or stage.name == stop_after:
            break
    outcomes += [
        StageResult(stage.name, "not_run") for stage in stages[len(outcomes) :]
    ]
    if error:
        raise RunFailed(outcomes) from error
    return outcomes


def _run_with_retries(
    stage: Stage, policy: RunPolicy
) -> tuple[StageResult, Exception | None]:
    attempts = 0
    while True:
        attempts += 1
        try:
            return StageResult(stage.name, "succeeded", stage.run(), attempts), None
        except Exception as error:
            # Validation errors are not retried, because the same data would fail again.
            if attempts > policy.retries or isinstance(error, ValidationError):
                return (
                    StageResult(stage.name, "failed", None, attempts, str(error)),
                    error,
                )
            log.warning("stage %s failed and is tried again", stage.name, exc_info=True)
            time.sleep(policy.retry_delay_seconds)
