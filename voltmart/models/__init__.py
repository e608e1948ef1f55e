"""Range, eligibility and adoption models, all trained on aggregated counts rather than individual rows."""
