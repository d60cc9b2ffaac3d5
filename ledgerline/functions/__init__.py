"""Column expressions and the NumPy kernels that model jobs run on executors."""
