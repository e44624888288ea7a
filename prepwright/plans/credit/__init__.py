"""Loan applications: loading, cleaning, profiling and credit risk prediction."""
