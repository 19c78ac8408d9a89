"""What Python workers remember between tasks."""

from __future__ import annotations

from pipewright.llm.common import worker_memory


def test_one_operator_at_a_time():
    worker_memory("a")["x"] = 1
    assert worker_memory("a") == {"x": 1}
    assert worker_memory("b") == {}
    assert worker_memory("a") == {}
