"""Watching the memory of the session's Python workers."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

import psutil


@contextmanager
def workers_grow_less_than(n_bytes: int, with_files: bool = False) -> Iterator[None]:
    """Fail if a worker gains that much in the block. Mapped files count only ``with_files``."""
    ended = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        growth = pool.submit(_measure_peak_growth, ended, with_files)
        try:
            yield
        finally:
            ended.set()
    assert growth.result() < n_bytes, f"a worker grew by {growth.result() >> 20} MB"


def _measure_peak_growth(ended: threading.Event, with_files: bool) -> int:
    least, growths = {}, []
    while not ended.wait(0.01):
        for process in psutil.Process().children(recursive=True):
            with suppress(psutil.Error):
                if "pyspark.daemon" in process.cmdline():
                    memory = process.memory_info()
                    own = memory.rss if with_files else memory.rss - memory.shared
                    least[process.pid] = min(own, least.get(process.pid, own))
                    growths.append(own - least[process.pid])
    return max(growths)
