"""Fault injection for interrupting a job just before it commits a version."""

from contextlib import contextmanager

import pytest

from flatlens.sources.versions import COMPLETION_MARKER, Folder


@contextmanager
def stopping_before(*parts: str):
    """Fail a job after it writes a version's data but before it writes the completion marker.

    Only versions whose path contains every string in `parts` are affected.
    """
    original_write_text = Folder.write_text

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        if name == COMPLETION_MARKER and all(part in folder.path for part in parts):
            raise InterruptedError("stopped for the test")
        original_write_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "write_text", fail_on_commit)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
