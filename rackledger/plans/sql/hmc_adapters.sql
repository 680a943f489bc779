-- uses: hmc_units
-- Every adapter of every VIOS and LPAR, as a.
SELECT * FROM (
    SELECT hmc_units.*, measurement, unnest((u -> path)::JSON[]) AS a
    FROM hmc_units JOIN (VALUES
        ('vios', 'vios_network_generic', '$.network.genericAdapters'),
        ('vios', 'vios_network_shared', '$.network.sharedAdapters'),
        ('vios', 'vios_network_virtual', '$.network.virtualEthernetAdapters'),
        ('vios', 'vios_network_sriov', '$.network.sriovLogicalPorts'),
        ('vios', 'vios_storage_virtual', '$.storage.genericVirtualAdapters'),
        ('vios', 'vios_storage_physical', '$.storage.genericPhysicalAdapters'),
        ('vios', 'vios_storage_FC', '$.storage.fiberChannelAdapters'),
        ('vios', 'vios_storage_SSP', '$.storage.sharedStoragePools'),
        ('lpar', 'lpar_net_virtual', '$.network.virtualEthernetAdapters'),
        ('lpar', 'lpar_network_sriov', '$.network.sriovLogicalPorts'),
        ('lpar', 'lpar_storage_virtual', '$.storage.genericVirtualAdapters'),
        ('lpar', 'lpar_storage_vFC', '$.storage.virtualFiberChannelAdapters')
    ) lists (kind, measurement, path) USING (kind)
)
WHERE json_type(a) = 'OBJECT'
