"""Site profile: every institution-specific value the audits depend on.

The reports compare course ids, URLs and file names against fixed strings
(institution code, LMS host, course suffixes, link rules, placeholder labels).
They live here, in one frozen dataclass, so a different site only swaps the
profile and never touches a report.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# Term codes: "1", a two-digit year, then the season digit 1, 4, 7 or 8.
TERM_PATTERN = "1[0-9]{2}[1478]"
_TERM_RE = re.compile(rf"\A{TERM_PATTERN}\Z")


class InvalidTermError(ValueError):
    """Raised before any Spark work when a term code is missing or malformed."""


def validate_term(term: str | None, required: bool = False) -> str | None:
    """Return the term unchanged if it is a full, literal term code.

    ``None`` is accepted (meaning "all terms") unless ``required``. The check is
    an exact match, so wildcard characters such as ``%`` are rejected.
    """
    if term is None:
        if required:
            raise InvalidTermError("a term code is required, e.g. '1157'")
        return None
    if not isinstance(term, str) or not _TERM_RE.match(term):
        raise InvalidTermError(
            f"invalid term {term!r}: expected '1', two digits, then 1, 4, 7 or 8"
        )
    return term


@dataclass(frozen=True)
class LinkRules:
    """Ordered rules that decide whether a link in course HTML is unmanaged."""

    # Placeholder the LMS writes in place of its own base URL, and its expansion.
    url_stub: str = "@X@EmbeddedFile.requestUrlStub@X@"
    lms_base_url: str = "https://bblearn.example.edu/"
    # Rule 1: links through the webmail redirector are always bad.
    webmail_redirect: str = "mail.example.edu/owa/redir.aspx"
    # Rule 4: an absolute URL is external unless it mentions the LMS host word.
    lms_host_word: str = "bblearn"
    # Rule 5: images inserted by the editor's emoticon tool.
    editor_image_marker: str = "/images/ci/"
    # Rule 6: substrings that mark a link into the LMS.
    lms_markers: tuple[str, ...] = ("courses", "webapps", "bbcswebdav", "webct", "vista")
    # Rule 6: tools that legitimately link into the LMS.
    lms_exemptions: tuple[str, ...] = (
        "/institution/",
        "/execute/viewdocumentation?",
        "/wvms-bb-bblearn",
        "/bb-collaborate-bblearn",
        "/vtbe-tinymce/tiny_mce",
        "webapps/login",
        "webapps/portal",
        "bbgs-nbc-content-integration-bblearn",
        "bb-selfpeer-bblearn",
    )
    # Rule 7: a link is relative (bad) unless it has one of these prefixes ...
    safe_prefixes: tuple[str, ...] = (
        "https://", "http://", "www", "javascript:", "mailto:", "#", "data:image/",
    )
    # ... or contains one of these substrings.
    safe_substrings: tuple[str, ...] = ("webapps", ".com", ".net", ".edu", ".org")


# The 24 media file extensions of the media-files report.
MEDIA_EXTENSIONS: tuple[str, ...] = (
    "aiff", "wav", "flac", "m4a", "wma", "mp3", "aac", "ra", "rm", "aup", "mid", "3gp",
    "avi", "flv", "m1v", "m2v", "fla", "m4v", "mkv", "mov", "mpeg", "mpg", "swf", "wmv",
)

# Placeholder titles the LMS stores for top-level folders, and their display labels.
TITLE_LABELS: tuple[tuple[str, str], ...] = (
    ("VISTA_ORGANIZER_PAGES.label", "Course Content"),
    ("COURSE_DEFAULT.Content.CONTENT_LINK.label", "Content"),
)


@dataclass(frozen=True)
class SiteProfile:
    """Institution-specific constants used by every report."""

    institution: str = "INST00"
    sis_suffix: str = ".INST-SIS"
    content_suffix: str = ".CONTENT"
    zero_credit_suffix: str = ".ZERO-CREDIT"
    instructor_role: str = "P"
    student_role: str = "S"
    enrollment_manager_role: str = "ENROLLMENT-MANAGER"
    integration_handler: str = "resource/x-bbgs-nbc-contentintegration"
    retired_media_url: str = "https://media.example.edu/~ctl/mediaPlayer"
    example_term: str = "1157"
    test_handler_like: str = "resource/x-bb-asmt-%-link"
    file_handler: str = "resource/x-bb-file"
    folder_handler: str = "resource/x-bb-folder"
    assessment_table: str = "COURSE_ASSESSMENT"
    internal_root: str = "/internal/courses"
    courses_root: str = "/courses"
    # Deployed library e-reserve pages; the hard-link scan uses the loose form
    # (unanchored, any case, the dot is a wildcard), the e-reserve listing the strict one.
    ereserve_loose: str = "(?is)(DVD|VT|T)[0-9]{2,5}_(.+).html"
    ereserve_strict: str = r"(?s)\A(DVD|VT|T)[0-9]{2,5}_(.+)\.html\z"
    media_extensions: tuple[str, ...] = MEDIA_EXTENSIONS
    media_mb_threshold: int = 50
    title_labels: tuple[tuple[str, str], ...] = TITLE_LABELS
    links: LinkRules = field(default_factory=LinkRules)

    def term_prefix(self, term: str) -> str:
        """Course-id prefix of a term, e.g. ``1157-INST00-``."""
        return f"{term}-{self.institution}-"


DEFAULT_SITE = SiteProfile()
