-- The provider dimension.
SELECT * FROM dim_providers
