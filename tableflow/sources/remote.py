"""Remote file systems chosen by URI scheme.

File readers and writers accept Hadoop settings as per-call options (keys
starting with ``fs.``), so object-store credentials and endpoints travel with
the read or write instead of being set globally on the session.
"""

from __future__ import annotations

from urllib.parse import urlparse


def scheme_of(uri: str) -> str:
    """The URI scheme, ``file`` for plain paths."""
    s = urlparse(uri).scheme
    return s or "file"


def remote_options(
    uri: str,
    access_key: str | None = None,
    secret_key: str | None = None,
    endpoint: str | None = None,
    path_style_access: bool | None = None,
    session_token: str | None = None,
) -> dict[str, str]:
    """Hadoop options for reading or writing ``uri``.

    * ``s3a://``: access and secret keys (plus a session token for temporary
      credentials), an optional custom endpoint and path-style access, all
      scoped to the bucket named in the URI.
    * ``hdfs://`` and ``file://``: no options; the name node comes from the URI.

    Anything else raises, so a typo in a location fails before any data moves.
    """
    scheme = scheme_of(uri)
    if scheme in ("file", "hdfs"):
        return {}
    if scheme != "s3a":
        raise ValueError(f"unsupported scheme {scheme!r}; use s3a://, hdfs:// or file://")
    bucket = urlparse(uri).netloc
    prefix = f"fs.s3a.bucket.{bucket}."
    opts: dict[str, str] = {}
    if access_key is not None:
        opts[prefix + "access.key"] = access_key
    if secret_key is not None:
        opts[prefix + "secret.key"] = secret_key
    if session_token is not None:
        opts[prefix + "session.token"] = session_token
        opts[prefix + "aws.credentials.provider"] = "org.apache.hadoop.fs.s3a.TemporaryAWSCredentialsProvider"
    if endpoint is not None:
        opts[prefix + "endpoint"] = endpoint
    if path_style_access is not None:
        opts[prefix + "path.style.access"] = "true" if path_style_access else "false"
    return opts
