"""Folder layout of the sink tables written by the jobs."""

from __future__ import annotations

import os
import re
import zlib
from dataclasses import dataclass


def input_name(base_dir: str) -> str:
    """A folder name for the outputs of an input folder; the checksum tells ``a-b`` from ``a_b``."""
    return f"{re.sub(r'[^A-Za-z0-9]+', '_', base_dir).strip('_') or 'input'}-{zlib.crc32(base_dir.encode()):08x}"


@dataclass(frozen=True)
class OutputLayout:
    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def archive(self) -> str:
        return self.path("raw_data")

    def post_table(self, table_name: str) -> str:
        return self.path(os.path.join("tables", table_name))

    @property
    def run_log(self) -> str:
        return self.path("run_log")

    @property
    def run_summary(self) -> str:
        return self.path("run_summary")

    @property
    def outbox(self) -> str:
        return self.path("outbox")

    @property
    def media_tracking(self) -> str:
        return self.path("media_tracking")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")
