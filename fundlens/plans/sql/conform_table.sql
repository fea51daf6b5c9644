-- The registry with the columns the audit needs, values unchanged.
SELECT _ord, CNPJ_Fundo, Denominacao_Social, Tipo_Fundo, Situacao, Administrador, GFI, Data_Atualizacao
FROM fund_registry
