"""Audit settings.  Defaults reproduce the established audit exactly."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AuditConfig:
    # Apply the fixes for known weaknesses of the established rules (64-bit
    # affinity masks, alias types counted twice, loose name matching of
    # foreign keys, text comparison of builds).  Off by default so scores
    # stay comparable with earlier audits.
    corrected: bool = False
    # The fragmentation check reads the largest catalog; turning it off
    # reports it as failed-unknown instead of silently passing.
    fragmentation_enabled: bool = True
    heap_rows_threshold: int = 200_000
    # Deal plan texts over so many tasks before they are parsed; for exports
    # that hold all plans in one row group.  Plan texts aren't moved by default.
    plan_tasks: int | None = None
    # A folder that keeps parsed plans between runs, so that each run parses
    # only the plans of new export files.
    parsed_plans: str | None = None
