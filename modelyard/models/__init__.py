"""Model fitting and scoring. Rows stay on the cluster; only model parameters are collected."""
