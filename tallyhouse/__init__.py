"""Turn untrusted daily sales files into reconciled revenue with a full audit trail."""
