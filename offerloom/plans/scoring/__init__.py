"""Rule-based scoring: signals, blended scores, offer selection and validation."""
