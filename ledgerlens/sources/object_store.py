"""Settings for reading ledger exports from an S3-compatible object store.

The export buckets are reached through Hadoop's `s3a://` connector, which must
be on the cluster's classpath. The caller supplies endpoint and credentials;
nothing is read from the environment here.
"""

from __future__ import annotations


def s3a_options(endpoint: str, access_key: str, secret_key: str, *,
                path_style: bool = True, tls: bool = True) -> dict[str, str]:
    """Spark session options (`spark.hadoop.fs.s3a.*`) for one S3-compatible endpoint.

    Pass them to `SparkSession.builder.config(map=...)`. Path-style access suits
    self-hosted stores; TLS stays on unless the endpoint is plain HTTP.
    """
    prefix = "spark.hadoop.fs.s3a."
    return {
        prefix + "endpoint": endpoint,
        prefix + "access.key": access_key,
        prefix + "secret.key": secret_key,
        prefix + "path.style.access": str(path_style).lower(),
        prefix + "connection.ssl.enabled": str(tls).lower(),
    }


def s3a_path(bucket: str, key: str) -> str:
    """`s3a://bucket/key` for a bucket and object key."""
    return f"s3a://{bucket.strip('/')}/{key.lstrip('/')}"
