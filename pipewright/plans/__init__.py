"""Pipeline specs, training strategies and the training jobs they drive."""
