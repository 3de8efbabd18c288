"""Declared schemas for all sources. Extra columns are allowed and column order is ignored."""

# The nine inputs of a warehouse build.
WAREHOUSE_SOURCES = {
    "src_auths": {"auth_id": "bigint", "handle": "string", "fullname": "string"},
    "src_dists": {
        "dist_id": "bigint",
        "dist_name": "string",
        "dist_vers": "string",
        "dist_file": "string",
        "auth_id": "bigint",
    },
    "src_mods": {"mod_name": "string", "mod_vers": "string", "dist_id": "bigint"},
    "src_uploads": {
        "seq": "bigint",
        "dist": "string",
        "version": "string",
        "author": "string",
        "filename": "string",
        "released": "bigint",
    },
    "src_testers": {
        "dist": "string",
        "version": "string",
        "pass": "bigint",
        "fail": "bigint",
        "na": "bigint",
        "unknown": "bigint",
    },
    "src_tickets": {
        "id": "bigint",
        "distribution": "string",
        "subject": "string",
        "status": "string",
        "severity": "string",
        "created": "string",
        "updated": "string",
    },
    "src_meta_dependency": {
        "release": "string",
        "module": "string",
        "version": "string",
        "phase": "string",
        "core": "double",
    },
    "src_meta_distribution": {
        "seq": "bigint",
        "release": "string",
        "meta": "bigint",
        "meta_license": "string",
    },
    "src_ratings": {
        "seq": "bigint",
        "distribution": "string",
        "rating": "string",
        "review_count": "bigint",
    },
}

# Raw inputs that a mirror provides instead of the prebuilt index and metadata.
MIRROR_SOURCES = {
    "download_lines": {"line_id": "bigint", "listing": "string", "line": "string"},
    "meta_documents": {"release": "string", "format": "string", "text": "string"},
    "core_modules": {"module": "string", "core": "double"},
}

# The modules provided by each release, including historical releases.
HISTORY_SOURCES = {
    "src_provides": {"release": "string", "module": "string", "version": "string"}
}

SOURCE_COLUMNS = WAREHOUSE_SOURCES | MIRROR_SOURCES | HISTORY_SOURCES


def source_schema(name: str) -> str:
    """Return a source's declared schema as a DDL string."""
    return ", ".join(
        f"`{column}` {dtype}" for column, dtype in SOURCE_COLUMNS[name].items()
    )
