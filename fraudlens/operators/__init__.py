"""DataFrame operators: detectors, scoring, evaluation, reports, triage, quality."""
