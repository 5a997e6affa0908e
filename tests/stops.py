"""Fault injection for testing job failures at publish time."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tillbook.sources.files import Folder

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopped_on_publishing(folder_suffix: str = "", *, published: bool = False):
    """Inject and expect a failure once a job's data is written, just before or after it publishes."""
    original_create_text = Folder.create_text

    def failing_create_text(folder, name, text):
        is_target = folder.path.endswith(folder_suffix)
        if published or not is_target:
            original_create_text(folder, name, text)
        if is_target:
            raise InterruptedError(INJECTED_FAILURE_MESSAGE)

    with patch.object(Folder, "create_text", failing_create_text), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
