"""Models trained on payment history. Rows stay on the executors; only coefficients are collected to the driver."""
