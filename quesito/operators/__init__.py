"""DataFrame steps: harmonization, column selection and conformance, codebook joins, checks and audits."""
