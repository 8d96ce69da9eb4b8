"""Settings persisted alongside state to prevent resuming with a different configuration."""

import json

from trisketch.errors import SettingsMismatch
from trisketch.sources.paths import SharedPath

_FILE_NAME = "_settings.json"


def save_or_validate_settings(state_dir: SharedPath, requested: dict) -> None:
    """Save ``requested`` to ``state_dir`` on first use; on later calls, raise if it differs."""
    settings_path = state_dir / _FILE_NAME
    if not settings_path.exists():
        settings_path.create_json(requested)
        return
    stored, requested = settings_path.read_json(), json.loads(json.dumps(requested))
    mismatched_keys = sorted(
        key for key in stored | requested if stored.get(key) != requested.get(key)
    )
    if mismatched_keys:
        raise SettingsMismatch(
            f"{state_dir} was made with other settings for: {', '.join(mismatched_keys)}"
        )


def load_settings(state_dir: SharedPath) -> dict:
    """Load the settings saved in ``state_dir``."""
    settings_path = state_dir / _FILE_NAME
    if not settings_path.exists():
        raise FileNotFoundError(f"nothing is stored in {state_dir}")
    return settings_path.read_json()
