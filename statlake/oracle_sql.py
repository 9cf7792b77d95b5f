"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement reads the raw tables registered as views under their own
names and returns what the job of the same name returns.  The statements
live beside the code they describe; this module only gathers them.
"""

from .plans.publish import (ARTIFACT_TOTALS_SQL, CURRENT_MANIFEST_SQL, UNREFERENCED_OBJECTS_SQL,
                            VERIFY_ARTIFACTS_SQL)

ORACLE_SQL: dict[str, str] = {
    "current_manifest": CURRENT_MANIFEST_SQL,
    "verify_artifacts": VERIFY_ARTIFACTS_SQL,
    "artifact_totals": ARTIFACT_TOTALS_SQL,
    "unreferenced_objects": UNREFERENCED_OBJECTS_SQL,
}
