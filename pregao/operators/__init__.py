"""DataFrame operators: role detection, refinement, audits and reports."""
