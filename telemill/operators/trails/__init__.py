"""Breadcrumb trails: the activity recorded on an install before an error."""
