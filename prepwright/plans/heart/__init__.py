"""Heart exam jobs: clinic export cleaning, smoking imputation and classifier selection."""
