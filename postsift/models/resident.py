"""Per-worker cache that reuses expensive-to-load objects across tasks."""

from __future__ import annotations

import sys
import types
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

# This package's modules are serialized with every task, so their globals do not persist. The cache
# lives in a module registered in the worker's sys.modules instead.
_CACHE_HOLDER_NAME = "_postsift_resident"
_MAX_ENTRIES_PER_WORKER = 3


@dataclass(frozen=True)
class WorkerCachedLoader:
    """Calls ``load`` on first access in each process and caches the result.

    Each instance has its own cache key. When a worker's cache is full, the least recently used entry is evicted.
    """

    load: Callable[[], Any]
    key: str = field(default_factory=lambda: uuid.uuid4().hex, init=False)

    def get(self) -> Any:
        cache_module = sys.modules.setdefault(
            _CACHE_HOLDER_NAME, types.ModuleType(_CACHE_HOLDER_NAME)
        )
        cache = vars(cache_module).setdefault("loaded", {})
        cache[self.key] = cache.pop(self.key) if self.key in cache else self.load()
        while len(cache) > _MAX_ENTRIES_PER_WORKER:
            del cache[next(iter(cache))]
        return cache[self.key]
