"""Deployment settings of an intake site.

The handlers' behaviour depends on which secrets and bindings are configured;
here each one is a plain field so a job can be run with any of them unset.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Limits enforced by the submission handler.
MAX_FILES = 6
MAX_FILE_BYTES = 8 * 1024 * 1024          # 8,388,608 bytes per file
MAX_REQUEST_BYTES = 55 * 1024 * 1024      # 57,671,680 bytes declared per request
MAX_SAFE_NAME = 120                       # characters of a stored file name
MAX_LOGGED_ERROR = 1000                   # characters of a non-JSON list-provider error

# Submission types the form accepts, and the default for a missing type.
SUBMISSION_TYPES = ("method", "variation", "reference")
DEFAULT_SUBMISSION_TYPE = "method"
TYPES_WITH_FILES = ("method", "variation")

STORAGE_PREFIX = "submissions/"
DEFAULT_CONTENT_TYPE = "application/octet-stream"


@dataclass(frozen=True)
class Settings:
    """What is configured for a deployment; ``None`` means unset."""

    list_key: str | None = None
    mail_key: str | None = None
    from_email: str | None = None
    editor_email: str | None = None
    file_token: str | None = None
    site_origin: str | None = None
    storage: bool = False
    challenge_enabled: bool = True
    site_name: str = "Archive"

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)

    def missing_mail_settings(self) -> list[str]:
        """Names of unset submission settings, in the order the handler logs them."""
        names = [("mail_key", self.mail_key), ("from_email", self.from_email),
                 ("editor_email", self.editor_email), ("file_token", self.file_token)]
        return [n for n, v in names if not v]


# The archive site's production configuration: every setting present.
ARCHIVE = Settings(
    list_key="configured",
    mail_key="configured",
    from_email="Archive <submissions@methods-archive.example>",
    editor_email="editors@methods-archive.example",
    file_token="ftk_9Qm2vX7pLr4Tz8Wc",
    site_origin="https://methods-archive.example",
    storage=True,
    challenge_enabled=True,
    site_name="Archive",
)
