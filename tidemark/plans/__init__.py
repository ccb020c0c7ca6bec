"""Pipeline steps that read and write the lake: staging, dump rebuild, mart builds."""
