"""The analytic jobs, one module per family of questions."""
