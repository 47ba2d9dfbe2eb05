"""Machine learning alternatives to the rule-based scores and segments."""
